-- Owner computer of each recovery key, key ID decoded from the GUID bytes.
WITH k AS (
  SELECT dn, name, hex(recovery_guid) AS h,
         lower(regexp_extract(dn, '^(?:\\.|[^\\,])*,(.*)$', 1)) AS parent
  FROM directory_objects WHERE recovery_guid IS NOT NULL),
i AS (
  SELECT *, substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2) || '-'
         || substr(h, 11, 2) || substr(h, 9, 2) || '-' || substr(h, 15, 2) || substr(h, 13, 2) || '-'
         || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS key_id
  FROM k)
SELECT i.dn AS key_dn, i.key_id, substr(i.key_id, 1, 8) AS key_prefix,
       split_part(i.name, '{', 1) AS key_date, o.dn AS computer_dn, o.name AS computer_name
FROM i LEFT JOIN directory_objects o ON lower(o.dn) = i.parent
