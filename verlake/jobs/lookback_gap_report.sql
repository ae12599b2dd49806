WITH r AS (SELECT DISTINCT CAST(db_updated AS DATE) AS run FROM lake_incidents),
g AS (SELECT lag(run) OVER (ORDER BY run) AS previous_run, run AS next_run FROM r),
gg AS (SELECT previous_run, next_run, CAST(date_diff('day', previous_run, next_run) AS INTEGER) AS gap_days FROM g
       WHERE previous_run IS NOT NULL AND date_diff('day', previous_run, next_run) > 3)
SELECT previous_run, next_run, gap_days,
  (SELECT count(DISTINCT l.id) FROM lake_incidents l WHERE l.updated_on >= previous_run + INTERVAL 1 DAY AND l.updated_on < next_run - INTERVAL 3 DAY)::BIGINT AS at_risk
FROM gg
