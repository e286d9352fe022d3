WITH hours AS (
    FROM owned_hours
    WHERE time BETWEEN '2024-12-19' AND '2025-01-02 09:00'
      AND NOT EXISTS (
          FROM refresh_runs r
          WHERE r.time_period = '1h' AND finished_at IS NOT NULL
            AND date_diff('hour', time, date_trunc('hour', started_at)) BETWEEN 1 AND lag_periods
      )
)
FROM {{plans/maintenance/hours_with_parents.sql}}
