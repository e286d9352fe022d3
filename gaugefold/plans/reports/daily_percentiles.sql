SELECT instance_id, parameter_id, day, n AS sample_count,
       sorted[(50 * n + 99) // 100] AS p50,
       sorted[(95 * n + 99) // 100] AS p95,
       sorted[(99 * n + 99) // 100] AS p99
FROM (
    SELECT instance_id, parameter_id, day, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM finite_samples
    GROUP BY ALL
)
