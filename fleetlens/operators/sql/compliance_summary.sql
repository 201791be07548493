-- Compliant and failing settings per device.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
ap AS (SELECT resource_id, unnest(applied_policies) AS a FROM snap),
pv AS (SELECT DISTINCT policy_name, key_path, value_name, value, type FROM policy_values),
j AS (SELECT ap.resource_id, pv.*, ap.a.applied_order AS applied_order
      FROM ap JOIN pv ON lower(pv.policy_name) = lower(ap.a.policy_name)
      WHERE lower(ap.a.policy_name) <> 'local policy'),
eff AS (
  SELECT resource_id, key_path, value_name, value, type, policy_name, applied_order FROM j
  QUALIFY row_number() OVER (PARTITION BY resource_id, lower(key_path), lower(value_name)
    ORDER BY applied_order DESC NULLS LAST, value NULLS LAST, type NULLS LAST,
             key_path NULLS LAST, value_name NULLS LAST, policy_name NULLS LAST) = 1),
reg AS (SELECT resource_id, unnest(registry) AS r, generate_subscripts(registry, 1) AS pos FROM snap),
obs AS (SELECT resource_id, lower(r.key_path) AS k, lower(r.value_name) AS n, r.value AS observed FROM reg
        QUALIFY row_number() OVER (PARTITION BY resource_id, lower(r.key_path), lower(r.value_name) ORDER BY pos) = 1),
verdict AS (
  SELECT e.resource_id, e.key_path, e.value_name, e.value AS expected, o.observed,
    CASE WHEN o.observed IS NULL THEN false
         WHEN lower(e.type) IN ('dword', 'qword')
           THEN coalesce(try_cast(o.observed AS BIGINT) = try_cast(e.value AS BIGINT), false)
         ELSE coalesce(o.observed = CASE WHEN ends_with(e.value, chr(0))
                       THEN substr(e.value, 1, length(e.value) - 1) ELSE e.value END, false) END AS compliant
  FROM eff e LEFT JOIN obs o ON o.resource_id = e.resource_id AND o.k = lower(e.key_path)
    AND o.n = lower(e.value_name)
  WHERE lower(e.type) IN ('dword', 'qword', 'string', 'expandstring'))
SELECT resource_id, count(*) AS rules, count_if(compliant) AS compliant,
  count(*) - count_if(compliant) AS failing, count_if(compliant) / count(*) AS ratio
FROM verdict GROUP BY resource_id
