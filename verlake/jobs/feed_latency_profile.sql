WITH v AS (SELECT id, updated_on, min(pulled_at) AS first FROM feed_records
           WHERE id IS NOT NULL AND try_cast(updated_on AS TIMESTAMP) IS NOT NULL GROUP BY id, updated_on)
SELECT CAST(first AS DATE) AS pull_date, count(*)::BIGINT AS versions,
       avg(epoch_us(first - try_cast(updated_on AS TIMESTAMP)) / 3600000000.0) AS mean_hours,
       max(epoch_us(first - try_cast(updated_on AS TIMESTAMP)) / 3600000000.0) AS max_hours
FROM v GROUP BY 1
