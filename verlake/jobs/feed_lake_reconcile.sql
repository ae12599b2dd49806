WITH runs AS (SELECT DISTINCT CAST(db_updated AS DATE) AS run_date FROM lake_incidents),
e AS (SELECT DISTINCT CAST(pulled_at AS DATE) AS run_date, CASE WHEN id IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END END AS id, try_cast(updated_on AS TIMESTAMP) AS updated_on
      FROM feed_records WHERE try_cast(updated_on AS TIMESTAMP) >= CAST(pulled_at AS DATE) - INTERVAL 3 DAY),
e2 AS (SELECT * FROM e WHERE id IS NOT NULL AND run_date IN (SELECT run_date FROM runs)),
l AS (SELECT DISTINCT CAST(db_updated AS DATE) AS run_date, id, updated_on FROM lake_incidents)
SELECT e2.run_date, e2.id, e2.updated_on, 'missing' AS status FROM e2
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.run_date = e2.run_date AND l.id = e2.id AND l.updated_on = e2.updated_on)
UNION ALL
SELECT l.run_date, l.id, l.updated_on, 'unexpected' FROM l
WHERE NOT EXISTS (SELECT 1 FROM e2 WHERE l.run_date = e2.run_date AND l.id = e2.id AND l.updated_on = e2.updated_on)
