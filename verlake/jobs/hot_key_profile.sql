WITH t AS (SELECT count(*) AS n FROM feed_records)
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT updated_on)::BIGINT AS versions, count(DISTINCT CAST(pulled_at AS DATE))::BIGINT AS pulls,
       count(*)::DOUBLE / any_value(t.n) AS share
FROM feed_records, t WHERE id IS NOT NULL GROUP BY id HAVING count(*)::DOUBLE / any_value(t.n) > 0.01
