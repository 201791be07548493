-- Host of the first content location that is not a PXE image share.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
v AS (SELECT resource_id, unnest(ts_variables) AS v, generate_subscripts(ts_variables, 1) AS pos FROM snap),
firsts AS (SELECT resource_id, lower(v.name) AS k, v.value AS value FROM v WHERE v.name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY resource_id, lower(v.name) ORDER BY pos) = 1),
loc AS (SELECT resource_id, value AS loc FROM firsts WHERE k = 'contentlocations'),
e AS (
  SELECT s.resource_id,
    list_filter(list_transform(string_split(l.loc, ','), lambda x: trim(x)),
                lambda x: x <> '' AND NOT contains(x, 'SMSPXEIMAGES$'))[1] AS first
  FROM snap s LEFT JOIN loc l USING (resource_id))
SELECT resource_id, CASE
  WHEN regexp_extract(first, '^\\\\([^\\]+)', 1) <> '' THEN regexp_extract(first, '^\\\\([^\\]+)', 1)
  WHEN regexp_extract(first, '(?i)^https?://([^/]+)', 1) <> '' THEN regexp_extract(first, '(?i)^https?://([^/]+)', 1)
  END AS host
FROM e
