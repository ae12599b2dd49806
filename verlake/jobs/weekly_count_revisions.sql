WITH w AS (
SELECT CAST(u AS DATE) AS week, u + INTERVAL 7 DAY AS ends
FROM (SELECT unnest(generate_series(date_trunc('week', min(db_updated)), max(db_updated), INTERVAL 7 DAY)) AS u, max(db_updated) AS last FROM lake_incidents)
WHERE u + INTERVAL 7 DAY <= last),
l AS (SELECT * FROM lake_incidents WHERE updated_on IS NOT NULL AND id <> 0),
f AS (
SELECT w.week, l.* FROM w JOIN l ON l.db_updated < w.ends
QUALIFY row_number() OVER (PARTITION BY w.week, l.id ORDER BY l.updated_on DESC, l.db_updated) = 1),
n AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, db_updated) = 1),
s AS (
SELECT week, primary_type, 1 AS fi, CAST(coalesce(arrest, false) AS INT) AS fa, 0 AS li, 0 AS la FROM f WHERE CAST(date_trunc('week', date) AS DATE) = week
UNION ALL
SELECT w.week, primary_type, 0, 0, 1, CAST(coalesce(arrest, false) AS INT) FROM n JOIN w ON CAST(date_trunc('week', n.date) AS DATE) = w.week)
SELECT week, primary_type, sum(fi)::BIGINT AS first_incidents, sum(fa)::BIGINT AS first_arrests, sum(li)::BIGINT AS latest_incidents, sum(la)::BIGINT AS latest_arrests
FROM s GROUP BY week, primary_type
