-- Apps deployed to the chosen collections, one row per category or a null category.
WITH d AS (SELECT ci_id, display_name, is_expired, categories, unnest(deployments) AS dep FROM applications),
c AS (SELECT d.*, unnest(CASE WHEN len(categories) = 0 THEN [NULL] ELSE categories END) AS category
      FROM d WHERE lower(dep.collection_id) IN ('ps100101', 'ps100102', 'ps100103', 'ps100107'))
SELECT DISTINCT ci_id, display_name, dep.collection_id AS collection_id,
       dep.collection_name AS collection_name, category, is_expired
FROM c
