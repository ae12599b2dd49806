WITH r AS (SELECT id, updated_on, arrest FROM arrest_history WHERE updated_on IS NOT NULL),
v AS (SELECT id, updated_on, bool_or(arrest) AS any_true FROM r GROUP BY id, updated_on),
n AS (SELECT id, updated_on, lag(any_true) OVER (PARTITION BY id ORDER BY updated_on) AS prev_true FROM v)
SELECT r.id, r.updated_on, r.arrest,
       CASE WHEN coalesce(r.arrest, false) AND NOT coalesce(n.prev_true, false) THEN CAST(r.updated_on AS DATE) END AS turned_on
FROM r JOIN n ON r.id = n.id AND r.updated_on = n.updated_on
