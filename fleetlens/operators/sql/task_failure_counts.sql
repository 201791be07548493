-- Failed steps per action for package PS100012, without the failure group.
SELECT s.action_name, count(*) AS failures
FROM task_steps s
JOIN devices d ON d.resource_id = s.resource_id
JOIN users u ON lower(u.user_name) = lower(d.user_name)
WHERE lower(s.package_id) = 'ps100012' AND s.exit_code <> 0
  AND length(s.action_name) > 0 AND length(s.group_name) > 0
  AND s.group_name <> 'Failure Group'
GROUP BY s.action_name
