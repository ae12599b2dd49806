WITH f AS (SELECT id, try_cast(updated_on AS TIMESTAMP) AS v, pulled_at FROM feed_records WHERE id IS NOT NULL AND try_cast(updated_on AS TIMESTAMP) IS NOT NULL),
m AS (SELECT id, pulled_at, max(v) AS mv FROM f GROUP BY id, pulled_at),
r AS (SELECT id, pulled_at, max(mv) OVER (PARTITION BY id ORDER BY pulled_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m)
SELECT f.id, f.v AS updated_on, f.pulled_at, r.before AS newest_seen
FROM f JOIN r ON f.id = r.id AND f.pulled_at = r.pulled_at WHERE f.v < r.before
