-- Fingerprint per package from file names and lengths.
WITH f AS (
  SELECT DISTINCT file_path, file_name, file_size FROM file_inventory
  WHERE NOT ends_with(lower(file_name), '.hash')),
s AS (
  SELECT *, strpos(lower(file_path), '\source$\drivers\') AS i FROM f),
p AS (
  SELECT *, substr(file_path, 1, i + 16) AS root, string_split(substr(file_path, i + 17), '\') AS parts
  FROM s WHERE i > 0),
q AS (
  SELECT root || array_to_string(parts[1:3], '\') || '\' AS package_path,
         array_to_string(parts[1:3], '_') AS package_name, file_path, file_name,
         upper(md5(file_name || file_size::VARCHAR)) AS h
  FROM p WHERE len(parts) >= 4)
SELECT package_name, package_path, count(*) AS files,
       upper(md5(string_agg(h, '' ORDER BY file_path COLLATE "C", file_name COLLATE "C"))) AS fingerprint
FROM q GROUP BY package_name, package_path
