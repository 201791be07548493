-- Final computer name, package ID and join per device.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
v AS (SELECT resource_id, unnest(ts_variables) AS v, generate_subscripts(ts_variables, 1) AS pos FROM snap),
firsts AS (SELECT resource_id, lower(v.name) AS k, v.value AS value FROM v WHERE v.name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY resource_id, lower(v.name) ORDER BY pos) = 1),
p AS (
  SELECT s.resource_id,
    max(CASE WHEN f.k = 'osdcomputername' THEN f.value END) AS req,
    max(CASE WHEN f.k = '_smstspackageid' THEN f.value END) AS pkg,
    max(CASE WHEN f.k = 'joinworkgroup' THEN f.value END) AS wg,
    max(CASE WHEN f.k = 'joindomain' THEN f.value END) AS dom
  FROM snap s LEFT JOIN firsts f USING (resource_id) GROUP BY s.resource_id)
SELECT p.resource_id,
  CASE WHEN trim(coalesce(req, '')) <> '' AND strpos(req, ':') = 0 THEN req ELSE d.name END AS computer_name,
  CASE WHEN trim(coalesce(pkg, '')) <> '' THEN upper(pkg) END AS package_id,
  CASE WHEN trim(coalesce(wg, '')) <> '' THEN 'workgroup' WHEN trim(coalesce(dom, '')) <> '' THEN 'domain' END AS join_type,
  CASE WHEN trim(coalesce(wg, '')) <> '' THEN wg WHEN trim(coalesce(dom, '')) <> '' THEN dom END AS join_target
FROM p JOIN devices d USING (resource_id)
