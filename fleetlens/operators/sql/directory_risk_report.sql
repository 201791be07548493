-- User accounts with lasting passwords, service names, writable groups or exposed credentials.
WITH findings AS (
  SELECT lower(trim(audit_findings.kind)) AS kind, list_filter(audit_findings.properties, lambda p: trim(p.value) <> '') AS p
  FROM site_records WHERE audit_findings IS NOT NULL),
named AS (
  SELECT kind, lower(trim(list_filter(p, lambda x: lower(x.name) = CASE kind WHEN 'managed_groups' THEN 'managercn' ELSE 'usernames' END)[1].value)) AS who,
    lower(trim(list_filter(p, lambda x: lower(x.name) = CASE kind WHEN 'managed_groups' THEN 'groupdn' ELSE 'file' END)[1].value)) AS what
  FROM findings WHERE kind = 'policy_files'
    OR kind = 'managed_groups' AND lower(trim(list_filter(p, lambda x: lower(x.name) = 'canmanagerwrite')[1].value)) = 'true'),
accounts AS (
  SELECT dn, sam_account_name, coalesce(account_control & 2 <> 0, false) AS disabled, last_logon,
    coalesce(account_control & 65536 <> 0, false) AS never_expires, len(spns) > 0 AS has_spn,
    (SELECT count(DISTINCT what) FROM named WHERE kind = 'managed_groups' AND who IN (lower(trim(o.sam_account_name)), lower(trim(o.cn)))) AS writable_groups,
    (SELECT count(DISTINCT what) FROM named WHERE kind = 'policy_files' AND who IN (lower(trim(o.sam_account_name)), lower(trim(o.cn)))) AS exposed_files
  FROM directory_objects o
  WHERE list_contains(list_transform(object_class, lambda c: lower(c)), 'user')
    AND NOT list_contains(list_transform(object_class, lambda c: lower(c)), 'computer'))
SELECT *, never_expires::INT + has_spn::INT + (writable_groups > 0)::INT + (exposed_files > 0)::INT AS risks
FROM accounts WHERE never_expires OR has_spn OR writable_groups > 0 OR exposed_files > 0
