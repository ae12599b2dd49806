WITH p AS (SELECT id, updated_on, min(date) AS d FROM incident_history WHERE updated_on IS NOT NULL GROUP BY id, updated_on),
f AS (SELECT *, min(updated_on) OVER (PARTITION BY id) AS first FROM p)
SELECT CAST(updated_on AS DATE) AS day, count(*)::BIGINT AS versions, count(DISTINCT id)::BIGINT AS incidents,
       count(*) FILTER (WHERE updated_on = first)::BIGINT AS first_versions,
       avg(CASE WHEN d IS NOT NULL THEN epoch_us(updated_on - d) / 86400000000.0 END) AS mean_age_days
FROM f GROUP BY 1
