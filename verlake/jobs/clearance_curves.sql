WITH newest AS (
SELECT id, primary_type, date FROM arrest_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1),
arrested AS (SELECT id, min(arrest_date) AS day FROM arrest_history GROUP BY id),
d AS (
SELECT n.primary_type, a.day IS NOT NULL AS arrested,
  greatest(0, date_diff('day', n.date::DATE, coalesce(a.day, (SELECT max(updated_on)::DATE FROM arrest_history)))) AS days
FROM newest n JOIN arrested a USING (id) WHERE n.date IS NOT NULL),
k AS (
SELECT t.primary_type, t.days, count(*) AS at_risk, count(*) FILTER (d.arrested AND d.days = t.days) AS arrests
FROM (SELECT DISTINCT primary_type, days FROM d WHERE arrested) t
JOIN d ON d.primary_type IS NOT DISTINCT FROM t.primary_type AND d.days >= t.days
GROUP BY ALL)
SELECT primary_type, days::INT AS days, at_risk, arrests,
  1 - product(1 - arrests / at_risk) OVER (PARTITION BY primary_type ORDER BY days) AS cleared
FROM k
