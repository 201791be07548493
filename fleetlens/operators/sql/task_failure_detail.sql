-- Failed steps of package PS100012 with device, user, shifted date/time and phase.
SELECT DISTINCT d.name AS device_name, u.full_name,
  strftime(s.execution_time - INTERVAL 5 HOUR, '%Y/%m/%d') AS date,
  strftime(s.execution_time - INTERVAL 5 HOUR, '%H:%M:%S') AS time,
  s.action_name, s.group_name, s.exit_code,
  CASE s.group_name WHEN 'Install Operating System' THEN 'OS' WHEN 'Drivers' THEN 'Drivers'
                    WHEN 'Applications' THEN 'Apps' END AS phase
FROM task_steps s
JOIN devices d ON d.resource_id = s.resource_id
JOIN users u ON lower(u.user_name) = lower(d.user_name)
WHERE lower(s.package_id) = 'ps100012' AND s.exit_code <> 0
  AND length(s.action_name) > 0 AND length(s.group_name) > 0
