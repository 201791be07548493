-- Drivers whose source folder or INF file is missing from the share.
WITH r AS (
  SELECT d.ci_id, d.package_name, d.source_path, d.inf_file, CASE
    WHEN d.source_path IS NULL THEN 'no_path'
    WHEN NOT EXISTS (SELECT 1 FROM file_inventory f WHERE lower(f.file_path) = lower(d.source_path)) THEN 'folder'
    WHEN NOT EXISTS (SELECT 1 FROM file_inventory f WHERE lower(f.file_path) = lower(d.source_path)
                     AND lower(f.file_name) = lower(d.inf_file)) THEN 'inf' END AS reason
  FROM drivers d)
SELECT * FROM r WHERE reason IS NOT NULL
