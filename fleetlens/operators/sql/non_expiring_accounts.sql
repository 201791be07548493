-- User accounts whose password never expires.
SELECT dn, name, sam_account_name, mail, account_control, (account_control & 2) <> 0 AS disabled,
       when_created, password_last_set, last_logon, object_category
FROM directory_objects
WHERE list_contains(list_transform(object_class, lambda c: lower(c)), 'user')
  AND NOT list_contains(list_transform(object_class, lambda c: lower(c)), 'computer')
  AND (account_control & 65536) <> 0
