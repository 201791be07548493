-- Objects with service principal names.
SELECT dn, sam_account_name,
  coalesce(list_contains(list_transform(object_class, lambda c: lower(c)), 'user')
    AND NOT list_contains(list_transform(object_class, lambda c: lower(c)), 'computer'), false) AS is_user,
  len(spns)::INT AS spn_count, spns
FROM directory_objects WHERE len(spns) > 0
