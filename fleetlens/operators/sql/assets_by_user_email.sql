-- Devices per user mail address.
SELECT lower(trim(u.mail)) AS mail, d.resource_id, min(d.name) AS name,
       min(u.unique_user_name) AS unique_user_name
FROM users u
JOIN devices d ON lower(d.top_console_user) = lower(u.unique_user_name)
WHERE u.mail IS NOT NULL
GROUP BY 1, 2
