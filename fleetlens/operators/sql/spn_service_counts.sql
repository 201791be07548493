-- Principal names per service class.
SELECT lower(split_part(spn, '/', 1)) AS service, count(*) AS spns
FROM (SELECT unnest(spns) AS spn FROM directory_objects)
GROUP BY 1
