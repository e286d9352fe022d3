WITH documents AS (
    SELECT line_id, received_at, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM sample_lines
),
fields AS (
    SELECT *,
           try_cast(doc ->> 'instanceId' AS BIGINT) AS instance_id,
           try_cast(doc ->> 'parameterId' AS BIGINT) AS parameter_id,
           make_timestamp(epoch_us(try_cast(doc ->> 'time' AS TIMESTAMPTZ))) AS time,
           doc ->> 'timePeriod' AS time_period,
           try_cast(doc ->> 'value' AS DOUBLE) AS value
    FROM documents
),
readings AS (
    FROM fields
    WHERE json_type(doc, '$.instanceId') IN ('BIGINT', 'UBIGINT') AND instance_id IS NOT NULL
      AND json_type(doc, '$.parameterId') IN ('BIGINT', 'UBIGINT') AND parameter_id IS NOT NULL
      AND json_type(doc, '$.timePeriod') = 'VARCHAR'
      AND coalesce(json_type(doc, '$.value'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND time IS NOT NULL
      AND regexp_full_match(
          doc ->> 'time', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)'
      )
)
SELECT line_id, time IS NOT NULL AS valid, instance_id, parameter_id, time, time_period, value
FROM sample_lines LEFT JOIN readings USING (line_id)
