-- BIOS version against the target for the make and model.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
t(make, model, major, minor) AS (VALUES ('Veltrix', 'Vx 7490', 1, 18), ('Veltrix', 'Vx 5400', 2, 3),
  ('Orinda Computing', 'EliteForm 840 G5', 1, 25), ('LENOVO', '20L6S0AB00', 2, 0))
SELECT s.resource_id, trim(s.hardware.make) AS make, trim(s.hardware.model) AS model,
  s.hardware.bios_major AS bios_major, s.hardware.bios_minor AS bios_minor,
  t.major AS target_major, t.minor AS target_minor,
  CASE WHEN s.hardware.bios_major IS NULL OR s.hardware.bios_minor IS NULL THEN NULL
       ELSE s.hardware.bios_major > t.major
            OR (s.hardware.bios_major = t.major AND s.hardware.bios_minor >= t.minor) END AS compliant
FROM snap s JOIN t ON lower(trim(s.hardware.make)) = lower(t.make)
                  AND lower(trim(s.hardware.model)) = lower(t.model)
