-- The add and remove plan in one table.
WITH rules(category, collection) AS (VALUES ('Core', 'PS100101'), ('Finance', 'PS100102'),
  ('Engineering', 'PS100103'), ('Design', 'PS100107')),
ac AS (SELECT ci_id, display_name, nal_paths, unnest(categories) AS app_category
       FROM applications WHERE is_expired = false),
desired AS (
  SELECT ac.ci_id, any_value(ac.display_name) AS display_name, lower(r.collection) AS coll,
         any_value(r.collection) AS collection, min(ac.app_category) AS category,
         any_value(ac.nal_paths) AS nal_paths
  FROM ac JOIN rules r ON lower(ac.app_category) = lower(r.category)
  GROUP BY ac.ci_id, lower(r.collection)),
actual AS (SELECT ci_id, display_name, unnest(deployments) AS dep FROM applications),
adds AS (
  SELECT 'add' AS action_kind, ci_id, display_name, collection AS collection_id, category,
    NULL::BIGINT AS assignment_id,
    coalesce(len(list_filter(nal_paths, lambda p: p IS NOT NULL)) = 0, true) AS needs_distribution
  FROM desired
  WHERE NOT EXISTS (SELECT 1 FROM actual x WHERE x.ci_id = desired.ci_id
                    AND lower(x.dep.collection_id) = desired.coll)),
removes AS (
  SELECT DISTINCT 'remove' AS action_kind, x.ci_id, x.display_name, x.dep.collection_id AS collection_id,
    NULL::VARCHAR AS category, x.dep.assignment_id AS assignment_id, NULL::BOOLEAN AS needs_distribution
  FROM actual x
  WHERE lower(x.dep.collection_id) IN (SELECT lower(collection) FROM rules)
    AND NOT EXISTS (SELECT 1 FROM desired d WHERE d.ci_id = x.ci_id AND d.coll = lower(x.dep.collection_id)))
SELECT * FROM adds UNION ALL SELECT * FROM removes
