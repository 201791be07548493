-- Content IDs each device needs for its selected drivers.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
hw AS (
  SELECT resource_id, lower(unnest(hardware_ids)) AS hid, lower(category) AS cat FROM (
    SELECT resource_id,
      split_part(trim(hardware.make), ' ', 1) || '_' || replace(hardware.model, ' ', '-') || '_'
        || CASE WHEN try_cast(os.build_number AS INT) >= 22000 THEN 'Win11' ELSE 'Win10' END AS category,
      list_distinct(flatten(list_transform(list_filter(coalesce(pnp_devices, []), lambda p: p.present = true),
        lambda p: list_filter(coalesce(p.hardware_ids, []), lambda i: contains(i, '\')))) ||
        list_transform(list_filter(flatten(list_transform(list_filter(coalesce(pnp_devices, []), lambda p: p.present = true),
          lambda p: list_filter(coalesce(p.hardware_ids, []), lambda i: contains(i, '\')))), lambda i: contains(i, '{')),
          lambda i: split_part(i, '\', 2))) AS hardware_ids
    FROM snap)),
cand AS (
  SELECT DISTINCT hw.resource_id, d.ci_id, d.inf_file, d.class, d.provider, d.driver_date, d.version, d.package_name
  FROM hw JOIN drivers d
    ON list_contains(list_transform(d.hardware_ids, lambda x: lower(x)), hw.hid)
   AND list_contains(list_transform(d.categories, lambda x: lower(x)), hw.cat)),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY resource_id, lower(inf_file), lower(class), lower(provider)
    ORDER BY driver_date DESC, list_transform(string_split(version, '.'), lambda x: try_cast(x AS BIGINT)) DESC,
             ci_id) = 1),
inst AS (SELECT resource_id, unnest(installed_drivers) AS i FROM snap),
selected AS (
  SELECT l.* FROM latest l WHERE EXISTS (
    SELECT 1 FROM inst WHERE inst.resource_id = l.resource_id AND lower(inst.i.class) = lower(l.class)
      AND lower(inst.i.provider) = lower(l.provider) AND lower(inst.i.inf_file) = lower(l.inf_file)
      AND (inst.i.driver_date < l.driver_date OR (inst.i.driver_date = l.driver_date
        AND list_transform(string_split(inst.i.version, '.'), lambda x: try_cast(x AS BIGINT))
          < list_transform(string_split(l.version, '.'), lambda x: try_cast(x AS BIGINT)))))),
content AS (
  SELECT DISTINCT s.resource_id, unnest(d.content_ids) AS content_id
  FROM selected s JOIN drivers d ON d.ci_id = s.ci_id)
SELECT * FROM content
