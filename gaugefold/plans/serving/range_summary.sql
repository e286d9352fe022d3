WITH tiles(time_period, unit, enclosing) AS (
    VALUES ('1h', 'hour', 'day'), ('1d', 'day', 'month'), ('1M', 'month', 'year'),
           ('1Y', 'year', NULL)
),
used AS (
    SELECT request_id, c.*
    FROM aligned_cells c
    JOIN tiles USING (time_period)
    JOIN read_requests USING (project_id, instance_id, parameter_id)
    WHERE coalesce(time >= from_time, true)
      AND coalesce(time + ('1 ' || unit)::INTERVAL <= to_time, true)
      AND (
          enclosing IS NULL
          OR date_trunc(enclosing, time) < from_time
          OR date_trunc(enclosing, time) + ('1 ' || enclosing)::INTERVAL > to_time
      )
)
SELECT request_id, count(time) AS cells_used,
       max(max_value) AS max_value, -max(-min_value) AS min_value, sum(sum_value) AS sum_value
FROM read_requests LEFT JOIN used USING (request_id)
GROUP BY request_id
