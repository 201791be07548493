-- Distribution points per unexpired app, collection and chosen category.
WITH a AS (
  SELECT *, len(list_filter(nal_paths, lambda p: p IS NOT NULL)) AS points
  FROM applications WHERE is_expired = false AND package_id IS NOT NULL),
c AS (SELECT a.*, unnest(categories) AS category FROM a WHERE points > 0),
d AS (SELECT c.*, unnest(CASE WHEN len(deployments) = 0 THEN [NULL] ELSE deployments END) AS dep FROM c)
SELECT DISTINCT ci_id, display_name, dep.collection_id AS collection_id,
       dep.collection_name AS collection_name, category, points::BIGINT AS points
FROM d WHERE lower(category) IN ('core', 'finance', 'engineering', 'design')
