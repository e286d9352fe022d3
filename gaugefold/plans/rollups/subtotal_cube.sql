SELECT parameter_id, scope,
       CASE scope WHEN 'fleet' THEN 0 WHEN 'project' THEN project_id ELSE instance_id END
           AS scope_id,
       coalesce(left(day::VARCHAR, letters), 'all') AS period,
       count(*) AS sample_count, count(DISTINCT instance_id) AS instance_count,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value
FROM finite_samples JOIN owners USING (instance_id),
     (VALUES ('fleet'), ('project'), ('instance')) AS scopes(scope),
     (VALUES (NULL), (4), (7), (10)) AS periods(letters)
GROUP BY ALL
