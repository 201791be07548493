-- Numbered Applications variables renumbered without gaps.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
v AS (SELECT resource_id, unnest(ts_variables) AS v, generate_subscripts(ts_variables, 1) AS pos FROM snap),
i AS (SELECT resource_id, pos, v.name AS old_name, v.value AS value, substr(v.name, 13, 3)::INT AS num
      FROM v WHERE regexp_matches(v.name, '(?i)^Applications[0-9]{3}$'))
SELECT resource_id, old_name,
  'Applications' || lpad((row_number() OVER (PARTITION BY resource_id ORDER BY num, pos))::VARCHAR, 3, '0') AS new_name,
  value
FROM i
