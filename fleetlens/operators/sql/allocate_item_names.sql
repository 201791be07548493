-- First free item name among name, name (1) ... name (99).
WITH req AS (SELECT DISTINCT policy_name AS requested FROM policy_values),
existing(name) AS (VALUES ('Baseline - Computer'), ('Baseline - Computer (1)'), ('Edge Hardening')),
cand AS (
  SELECT requested, i, CASE WHEN i = 0 THEN requested ELSE requested || ' (' || i::VARCHAR || ')' END AS name
  FROM req, range(0, 100) t(i)),
free AS (
  SELECT requested, arg_min(name, i) AS allocated FROM cand
  WHERE lower(name) NOT IN (SELECT lower(name) FROM existing) GROUP BY requested)
SELECT req.requested, free.allocated FROM req LEFT JOIN free USING (requested)
