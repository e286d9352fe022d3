WITH judged AS (
    SELECT *, time > written_at + INTERVAL 5 MINUTE AS ahead,
           time < written_at - INTERVAL 30 DAY AS behind,
           abs(epoch_us(time) - epoch_us(written_at)) // 1000000 AS seconds
    FROM raw_data
)
SELECT instance_id, count(*) AS row_count,
       count(*) FILTER (ahead) AS ahead_count, count(*) FILTER (behind) AS behind_count,
       max(seconds) FILTER (ahead) AS max_seconds_ahead,
       max(seconds) FILTER (behind) AS max_seconds_behind,
       max(written_at) FILTER (ahead OR behind) AS last_wrong_at
FROM judged
GROUP BY instance_id
HAVING bool_or(ahead OR behind)
