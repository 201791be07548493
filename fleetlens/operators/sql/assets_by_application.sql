-- Program rows matching '%chrome%' with device and primary user.
WITH u AS (
  SELECT lower(unique_user_name) AS k, full_name, mail FROM users
  QUALIFY row_number() OVER (PARTITION BY lower(unique_user_name) ORDER BY unique_user_name) = 1)
SELECT d.resource_id, d.name, p.display_name, p.publisher, p.version, p.install_date,
       d.top_console_user, u.full_name, u.mail
FROM programs p
JOIN devices d ON d.resource_id = p.resource_id
LEFT JOIN u ON u.k = lower(d.top_console_user)
WHERE p.display_name ILIKE '%chrome%'
