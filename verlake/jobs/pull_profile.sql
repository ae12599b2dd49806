WITH b AS (
  SELECT CAST(pulled_at AS DATE) AS pull_date, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids,
         min(try_cast(updated_on AS TIMESTAMP)) AS oldest, max(try_cast(updated_on AS TIMESTAMP)) AS newest,
         count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids
  FROM feed_records GROUP BY 1),
p AS (SELECT DISTINCT CAST(pulled_at AS DATE) AS pull_date, id, updated_on FROM feed_records WHERE id IS NOT NULL AND updated_on IS NOT NULL),
c AS (SELECT p.pull_date, count(*) AS carried FROM p JOIN p q ON q.pull_date = p.pull_date - 1 AND q.id = p.id AND q.updated_on = p.updated_on GROUP BY 1)
SELECT b.pull_date, rows, ids, coalesce(carried, 0)::BIGINT AS carried, oldest, newest, null_ids
FROM b LEFT JOIN c ON b.pull_date = c.pull_date
