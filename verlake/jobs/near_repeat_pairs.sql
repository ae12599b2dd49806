WITH p AS (
SELECT id, primary_type, date, x_coordinate AS x, y_coordinate AS y FROM incident_current
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1),
d AS (
SELECT a.primary_type, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS far, abs(epoch_us(a.date) - epoch_us(b.date)) AS gap
FROM p a JOIN p b ON a.primary_type = b.primary_type AND a.id < b.id
WHERE a.x <> 0 AND a.y <> 0 AND b.x <> 0 AND b.y <> 0),
n AS (
SELECT primary_type,
  CASE WHEN far <= 500 * 500 THEN 500 WHEN far <= 1000 * 1000 THEN 1000 WHEN far <= 1500 * 1500 THEN 1500 END AS within_distance,
  CASE WHEN gap <= 7 * 86400000000 THEN 7 WHEN gap <= 14 * 86400000000 THEN 14 WHEN gap <= 21 * 86400000000 THEN 21 WHEN gap <= 28 * 86400000000 THEN 28 END AS within_days
FROM d)
SELECT primary_type, within_distance, within_days, count(*) AS pairs,
  sum(count(*)) OVER (PARTITION BY primary_type, within_distance)::DOUBLE * sum(count(*)) OVER (PARTITION BY primary_type, within_days)::DOUBLE
    / sum(count(*)) OVER (PARTITION BY primary_type)::DOUBLE AS expected
FROM n WHERE within_distance IS NOT NULL AND within_days IS NOT NULL
GROUP BY 1, 2, 3
