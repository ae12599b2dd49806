WITH b AS (SELECT min(db_updated)::DATE AS first, max(db_updated)::DATE AS last FROM lake_incidents),
i AS (
SELECT date::DATE AS day, date_diff('day', date::DATE, (min(db_updated) OVER (PARTITION BY id))::DATE) AS delay
FROM lake_incidents WHERE id <> 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, db_updated) = 1),
k AS (SELECT * FROM i WHERE delay BETWEEN 0 AND 28),
c AS (SELECT delay FROM k, b WHERE day >= first AND day + 28 <= last),
d AS (SELECT last - age::INT AS day, age FROM b, range(28) r(age)),
r AS (
SELECT d.day, (SELECT count(*) FROM k WHERE k.day = d.day) AS reported,
  (SELECT count(*) FILTER (delay <= d.age) / nullif(count(*), 0) FROM c) AS reported_share
FROM d)
SELECT day, reported, reported_share, reported / nullif(reported_share, 0) AS estimated FROM r
