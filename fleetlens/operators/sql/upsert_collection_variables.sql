-- Variables of side-by-side app collections after an upsert into an empty store.
WITH d AS (SELECT ci_id, ci_unique_id, display_name, unnest(deployments) AS dep FROM applications),
s AS (SELECT * FROM d WHERE starts_with(lower(dep.collection_name), '[sxs ')),
v AS (
  SELECT dep.collection_id AS collection_id, ci_id, 'ApplicationName' AS name, display_name AS value FROM s
  UNION ALL SELECT dep.collection_id, ci_id, 'ApplicationID', ci_id::VARCHAR FROM s
  UNION ALL SELECT dep.collection_id, ci_id, 'ApplicationUniqueID', split_part(ci_unique_id, '/', 2) FROM s
  UNION ALL SELECT dep.collection_id, ci_id, 'SxS_' || ci_id::VARCHAR, display_name FROM s)
SELECT collection_id, name, value FROM v
QUALIFY row_number() OVER (PARTITION BY lower(collection_id), lower(name) ORDER BY ci_id DESC) = 1
