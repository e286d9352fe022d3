WITH readings AS (
    SELECT instance_id, parameter_id, day, date_trunc('minute', time) AS clock_minute,
           arg_max(value, time) AS reading
    FROM finite_samples
    WHERE value >= 0 AND (parameter_id IN (106, 107) OR parameter_id = 108 AND value <= 1)
    GROUP BY ALL
),
days AS (
    SELECT project_id, day, sum(60 * r.reading) AS requests,
           sum(r.reading * l.reading) AS waited,
           sum(r.reading) FILTER (l.reading IS NOT NULL) AS timed,
           sum(r.reading * e.reading) AS failed,
           sum(r.reading) FILTER (e.reading IS NOT NULL) AS judged
    FROM (FROM readings WHERE parameter_id = 106) r
    LEFT JOIN (FROM readings WHERE parameter_id = 107) l USING (instance_id, day, clock_minute)
    LEFT JOIN (FROM readings WHERE parameter_id = 108) e USING (instance_id, day, clock_minute)
    JOIN owners USING (instance_id)
    GROUP BY ALL
)
SELECT project_id, day, requests,
       waited / nullif(timed, 0) AS mean_latency,
       failed / nullif(judged, 0) AS error_share,
       sum(failed) OVER so_far / nullif(sum(judged) OVER so_far, 0) AS month_error_share
FROM days
WINDOW so_far AS (PARTITION BY project_id, date_trunc('month', day) ORDER BY day)
