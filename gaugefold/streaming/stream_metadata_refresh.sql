SELECT instance_id, parameter_id, time,
       (SELECT min(project_id) FROM edited_members m WHERE m.instance_id = h.instance_id)
           AS project_id,
       max_value, min_value, avg_value, sum_value
FROM sample_hours h
