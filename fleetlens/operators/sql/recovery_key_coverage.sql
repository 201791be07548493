-- Active computers with their escrowed recovery keys, or nulls.
WITH c AS (
  SELECT dn, name, coalesce(has_tpm_owner, false) OR coalesce(has_tpm_link, false) AS tpm
  FROM directory_objects
  WHERE list_contains(list_transform(object_class, lambda x: lower(x)), 'computer')
    AND (coalesce(account_control, 0) & 2) = 0
    AND last_logon >= TIMESTAMP '2024-03-31 00:00:00' - INTERVAL 90 DAY),
k AS (
  SELECT lower(regexp_extract(dn, '^(?:\\.|[^\\,])*,(.*)$', 1)) AS parent,
         regexp_extract(name, '\{([^}]*)\}', 1) AS key_id, split_part(name, '{', 1) AS key_date,
         when_created AS key_created
  FROM directory_objects
  WHERE list_contains(list_transform(object_class, lambda x: lower(x)), 'msfve-recoveryinformation'))
SELECT c.dn AS computer_dn, c.name AS computer_name, c.tpm, k.key_id, k.key_date, k.key_created
FROM c LEFT JOIN k ON k.parent = lower(c.dn)
