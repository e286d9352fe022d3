WITH states AS (
    SELECT project_id, instance_id, NULL::TIMESTAMP AS changed_at, true AS inside FROM members
    UNION ALL
    SELECT project_id, instance_id, changed_at, arg_max(change_type, change_id) = 'add'
    FROM edits
    GROUP BY ALL
),
turns AS (
    FROM states
    QUALIFY inside <> lag(inside, 1, false)
        OVER (PARTITION BY project_id, instance_id ORDER BY changed_at NULLS FIRST)
)
SELECT project_id, instance_id, (count(*) FILTER (inside) OVER pair)::INTEGER AS spell,
       changed_at AS valid_from, lead(changed_at) OVER pair AS valid_to
FROM turns
WINDOW pair AS (PARTITION BY project_id, instance_id ORDER BY changed_at NULLS FIRST)
QUALIFY inside
