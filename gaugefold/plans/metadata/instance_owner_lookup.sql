SELECT instance_id, project_id, name AS project_name,
       (SELECT count(*) FROM members m WHERE m.instance_id = ids.instance_id) AS project_count,
       instance_id IN (SELECT instance_id FROM instances) AS registered
FROM (SELECT instance_id FROM instances UNION SELECT instance_id FROM members) ids
LEFT JOIN owners USING (instance_id)
LEFT JOIN projects USING (project_id)
