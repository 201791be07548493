-- Deployments of expired apps to withdraw, with the first matching rule.
WITH d AS (SELECT ci_id, display_name, unnest(deployments) AS dep FROM applications WHERE is_expired = true),
r AS (
  SELECT ci_id, display_name, dep.assignment_id AS assignment_id, dep.collection_id AS collection_id,
    dep.collection_name AS collection_name, CASE
      WHEN lower(dep.collection_name) = lower(display_name) THEN 'same_name'
      WHEN starts_with(lower(dep.collection_name), 'software library - ') THEN 'library'
      WHEN starts_with(lower(dep.collection_name), '[sxs ')
           AND contains(lower(dep.collection_name), lower(display_name)) THEN 'sxs' END AS rule
  FROM d)
SELECT * FROM r WHERE rule IS NOT NULL
