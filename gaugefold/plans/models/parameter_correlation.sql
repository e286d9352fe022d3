WITH hours AS (
    SELECT *, min(parameter_id) OVER (PARTITION BY project_id, instance_id) AS lead_parameter_id
    FROM aligned_cells
    WHERE time_period = '1h' AND isfinite(avg_value)
)
SELECT project_id, instance_id, h.parameter_id, h.lead_parameter_id, count(*) AS pair_count,
       if(min(h.avg_value) < max(h.avg_value) AND min(l.avg_value) < max(l.avg_value),
          corr(h.avg_value, l.avg_value), NULL) AS correlation
FROM hours h JOIN hours l USING (project_id, instance_id, time)
WHERE l.parameter_id = h.lead_parameter_id AND h.parameter_id <> l.parameter_id
GROUP BY ALL
HAVING count(*) >= 24
