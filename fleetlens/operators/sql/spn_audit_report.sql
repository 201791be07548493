-- User accounts with SPNs, names joined by ';'.
SELECT dn, sam_account_name, len(spns)::INT AS spn_count, array_to_string(spns, ';') AS spn_list
FROM directory_objects
WHERE len(spns) > 0
  AND list_contains(list_transform(object_class, lambda c: lower(c)), 'user')
  AND NOT list_contains(list_transform(object_class, lambda c: lower(c)), 'computer')
