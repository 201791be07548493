-- Deployment runs of each device: a run ends where the step number stops rising.
WITH steps AS (
  SELECT resource_id, package_id, advertisement_id, execution_time, step, any_value(action_name) AS action_name,
    any_value(group_name) AS group_name, any_value(exit_code) AS exit_code
  FROM task_steps GROUP BY ALL),
marked AS (
  SELECT *, coalesce(step <= lag(step) OVER w, true)::INT AS starts FROM steps
  WINDOW w AS (PARTITION BY resource_id, package_id, advertisement_id ORDER BY execution_time, step)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY resource_id, package_id, advertisement_id
    ORDER BY execution_time, step ROWS UNBOUNDED PRECEDING)::INT AS run FROM marked),
failed AS (
  SELECT * FROM numbered WHERE exit_code <> 0
  QUALIFY row_number() OVER (PARTITION BY resource_id, package_id, advertisement_id, run ORDER BY execution_time, step) = 1)
SELECT n.resource_id, n.package_id, n.advertisement_id, n.run, min(n.execution_time) AS started_at,
  max(n.execution_time) AS ended_at, count(*) AS steps, count(*) FILTER (n.exit_code <> 0) AS failed_steps,
  any_value(f.action_name) AS failed_action, any_value(f.group_name) AS failed_group, any_value(f.exit_code) AS exit_code
FROM numbered n LEFT JOIN failed f USING (resource_id, package_id, advertisement_id, run)
GROUP BY n.resource_id, n.package_id, n.advertisement_id, n.run
