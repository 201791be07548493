-- All PXE component messages, one row per insert string and attribute.
WITH m AS (SELECT * FROM status_messages WHERE lower(component) = 'smspxe'),
s AS (SELECT m.*, unnest(CASE WHEN len(coalesce(insert_strings, [])) = 0 THEN [NULL::BIGINT]
                              ELSE range(1, len(insert_strings) + 1) END) AS si FROM m),
a AS (SELECT s.*, unnest(CASE WHEN len(coalesce(attributes, [])) = 0 THEN [NULL::BIGINT]
                              ELSE range(1, len(attributes) + 1) END) AS ai FROM s)
SELECT record_id, message_id, component, machine_name, time,
       si::INT AS string_ordinal, insert_strings[si] AS insert_string,
       ai::INT AS attribute_ordinal, attributes[ai].attribute_id AS attribute_id,
       attributes[ai].value AS attribute_value
FROM a
