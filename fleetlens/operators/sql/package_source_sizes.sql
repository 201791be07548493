-- Source size of each driver package in KiB to two places.
WITH folders AS (SELECT DISTINCT package_name, lower(source_path) AS folder FROM drivers
                 WHERE source_path IS NOT NULL),
f AS (SELECT DISTINCT file_path, file_name, file_size FROM file_inventory),
m AS (SELECT DISTINCT folders.package_name, f.file_path, f.file_name, f.file_size
      FROM folders JOIN f ON starts_with(lower(f.file_path), folders.folder)),
s AS (SELECT package_name, count(*) AS files, sum(file_size) AS bytes FROM m GROUP BY 1)
SELECT n.package_name, coalesce(s.files, 0)::BIGINT AS files,
       round(coalesce(s.bytes, 0)::DECIMAL(38, 0) / 1024, 2)::DECIMAL(20, 2) AS size_kib
FROM (SELECT DISTINCT package_name FROM drivers) n LEFT JOIN s USING (package_name)
