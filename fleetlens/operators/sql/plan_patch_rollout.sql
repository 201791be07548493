-- Each rule's monthly run on each rollout ring: how many updates it selects, and the
-- first maintenance window of the ring's collection once the deadline has come.
WITH months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS m),
tuesdays AS (SELECT m, m + ((2 - isodow(m) + 7) % 7 + 7)::INT AS tuesday FROM months),
rules AS (SELECT update_rules.* FROM site_records WHERE update_rules IS NOT NULL),
runs AS (SELECT r.*, tuesday + 2 AS run_on FROM rules r, tuesdays WHERE m BETWEEN DATE '2024-01-01' AND DATE '2024-03-01'),
selected AS (
  SELECT r.rule_name, r.run_on, count(*) AS updates, sum(coalesce(u.size_bytes, 0))::BIGINT AS total_bytes
  FROM runs r JOIN software_updates u
    ON u.published_at < r.run_on AND lower(u.language) = 'english' AND NOT u.is_superseded
   AND list_contains(list_transform(r.products, lambda x: lower(x)), lower(u.product))
   AND list_contains(list_transform(r.classifications, lambda x: lower(x)), lower(u.classification))
   AND len(list_filter(coalesce(r.excluded_terms, []),
     lambda x: trim(x) <> '' AND contains(lower(u.title), lower(x)))) = 0
  GROUP BY ALL),
rings AS (SELECT rollout_rings.* FROM site_records WHERE rollout_rings IS NOT NULL),
planned AS (
  SELECT r.rule_name, r.run_on, g.collection_id, r.run_on + g.available_days AS available_on,
    r.run_on + g.available_days + g.required_days AS deadline_on
  FROM runs r, rings g),
openings AS (
  SELECT lower(w.collection_id) AS collection, (tuesday + w.plus_days)::TIMESTAMP
    + to_hours(w.start_hour) + to_minutes(w.start_minute) AS opens
  FROM (SELECT window_specs.* FROM site_records WHERE window_specs IS NOT NULL) w, tuesdays)
SELECT p.rule_name, p.run_on, p.collection_id, p.available_on, p.deadline_on,
  coalesce(s.updates, 0) AS updates, coalesce(s.total_bytes, 0) AS total_bytes,
  (SELECT min(opens) FROM openings o WHERE o.collection = lower(p.collection_id) AND o.opens >= p.deadline_on) AS install_at
FROM planned p LEFT JOIN selected s USING (rule_name, run_on)
