-- Devices with any product code of a deployment type installed.
WITH t AS (SELECT ci_id, unnest(deployment_types) AS dt FROM applications),
c AS (SELECT ci_id, dt.name AS deployment_type,
             unnest([dt.product_code, dt.source_update_code, dt.detection_code]) AS code FROM t)
SELECT DISTINCT c.ci_id, c.deployment_type, p.resource_id
FROM c JOIN programs p ON upper(trim(p.product_code)) = upper(trim(c.code))
WHERE c.code IS NOT NULL AND trim(c.code) <> ''
