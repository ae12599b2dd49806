WITH pv AS (
  SELECT id, updated_on, count(*) AS n, count(*) FILTER (WHERE is_active) AS n_active,
         count(*) FILTER (WHERE (NOT is_active AND record_expr_date = TIMESTAMP '2099-12-31 00:00:00') OR (is_active AND record_expr_date IS DISTINCT FROM TIMESTAMP '2099-12-31 00:00:00')) AS n_oc
  FROM incident_history GROUP BY id, updated_on),
pid AS (
  SELECT id, sum(n) AS n, sum(n_active) AS active,
         sum(CASE WHEN updated_on IS NOT NULL AND n >= 2 THEN n ELSE 0 END) AS repeated,
         sum(CASE WHEN updated_on IS NULL THEN n ELSE 0 END) AS nulls,
         sum(CASE WHEN updated_on IS NOT NULL THEN n_active ELSE 0 END) - coalesce(arg_max(n_active, updated_on), 0) AS not_newest,
         sum(n_oc) AS oc
  FROM pv GROUP BY id)
SELECT id, 'no_active' AS problem, n::BIGINT AS rows FROM pid WHERE active = 0
UNION ALL SELECT id, 'many_active', active::BIGINT FROM pid WHERE active >= 2
UNION ALL SELECT id, 'repeated_version', repeated::BIGINT FROM pid WHERE repeated > 0
UNION ALL SELECT id, 'null_version', nulls::BIGINT FROM pid WHERE nulls > 0
UNION ALL SELECT id, 'active_not_newest', not_newest::BIGINT FROM pid WHERE not_newest > 0
UNION ALL SELECT id, 'open_closed', oc::BIGINT FROM pid WHERE oc > 0
