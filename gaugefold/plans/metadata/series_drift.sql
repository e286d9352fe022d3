SELECT instance_id, parameter_id,
       CASE
           WHEN count(time) = 0 THEN 'silent'
           WHEN count(time) = count(*) THEN 'undeclared'
           ELSE 'reporting'
       END AS status,
       count(time) AS sample_count, min(time) AS first_time, max(time) AS last_time
FROM (FROM samples UNION ALL BY NAME FROM declared)
GROUP BY instance_id, parameter_id
