-- Deployment variables whose names match none of the deny patterns.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
v AS (SELECT resource_id, unnest(ts_variables) AS v, generate_subscripts(ts_variables, 1) AS position FROM snap)
SELECT resource_id, position::INT AS position, v.name AS name, v.value AS value FROM v
WHERE NOT coalesce(regexp_matches(v.name, '(?i)(_OSDOAF|_SMSTSReserved|_SMSTSTaskSequence)'), false)
