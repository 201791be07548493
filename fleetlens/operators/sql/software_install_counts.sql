-- Devices and installs per program title and version.
SELECT min(trim(display_name)) AS title, version, count(DISTINCT resource_id) AS devices,
       count(*) AS installs
FROM programs
GROUP BY lower(trim(display_name)), version
