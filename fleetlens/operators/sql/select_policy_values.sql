-- Non-empty baseline values under the Software and System keys of both hives.
SELECT DISTINCT policy_name, key_path, value_name, value, type FROM policy_values
WHERE contains(lower(policy_name), 'baseline')
  AND (starts_with(lower(key_path), 'hklm\software\') OR starts_with(lower(key_path), 'hklm\system\')
    OR starts_with(lower(key_path), 'hkcu\software\') OR starts_with(lower(key_path), 'hkcu\system\'))
  AND value IS NOT NULL AND value <> ''
