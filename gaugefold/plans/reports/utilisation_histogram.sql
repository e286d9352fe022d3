WITH bands AS (
    SELECT project_id, parameter_id,
           CASE
               WHEN value < low THEN -1
               WHEN value > high THEN 10
               ELSE least(floor(10 * (value - low) / (high - low)), 9)::INTEGER
           END AS band,
           count(*) AS sample_count, count(DISTINCT instance_id) AS instance_count
    FROM finite_samples JOIN owners USING (instance_id) JOIN bounds USING (parameter_id)
    GROUP BY ALL
)
SELECT *, sample_count / sum(sample_count) OVER (PARTITION BY project_id, parameter_id) AS share
FROM bands
