-- How each package deploys to each hardware model; the runs are those of deployment_runs.
WITH runs AS (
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
  GROUP BY n.resource_id, n.package_id, n.advertisement_id, n.run),
snap AS (
  SELECT resource_id, trim(hardware.make) AS make,
    CASE WHEN upper(trim(hardware.make)) = 'LENOVO' AND trim(coalesce(hardware.product_version, '')) <> ''
      THEN trim(hardware.product_version) ELSE trim(hardware.model) END AS model
  FROM device_inventory QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
known AS (SELECT r.*, make, model, epoch_us(ended_at) - epoch_us(started_at) AS took FROM runs r LEFT JOIN snap USING (resource_id)),
latest AS (
  SELECT * FROM known QUALIFY row_number() OVER (
    PARTITION BY resource_id, package_id ORDER BY started_at DESC, advertisement_id DESC, run DESC) = 1),
broken AS (SELECT package_id, make, model, count(*) AS n FROM latest WHERE failed_steps > 0 GROUP BY ALL),
actions AS (
  SELECT package_id, make, model, failed_action, count(*) AS n FROM known
  WHERE failed_steps > 0 AND trim(failed_action) <> '' GROUP BY package_id, make, model, failed_action
  QUALIFY row_number() OVER (PARTITION BY package_id, make, model ORDER BY count(*) DESC, failed_action) = 1),
counted AS (
  SELECT package_id, make, model, count(*) AS runs, count(*) FILTER (failed_steps > 0) AS failed_runs,
    count(DISTINCT resource_id) AS devices, median(took) FILTER (failed_steps = 0) / 60000000 AS median_minutes
  FROM known GROUP BY ALL)
SELECT c.package_id, c.make, c.model, c.runs, c.failed_runs, c.devices, coalesce(b.n, 0) AS still_failing,
  c.median_minutes, a.failed_action AS first_failure
FROM counted c
LEFT JOIN broken b ON (c.package_id, coalesce(c.make, '-'), coalesce(c.model, '-')) = (b.package_id, coalesce(b.make, '-'), coalesce(b.model, '-'))
LEFT JOIN actions a ON (c.package_id, coalesce(c.make, '-'), coalesce(c.model, '-')) = (a.package_id, coalesce(a.make, '-'), coalesce(a.model, '-'))
