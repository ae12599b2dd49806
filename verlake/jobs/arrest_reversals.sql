WITH v AS (
  SELECT id, updated_on, arrest FROM incident_history WHERE updated_on IS NOT NULL AND arrest IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY is_active DESC NULLS LAST) = 1),
n AS (SELECT *, lag(arrest) OVER (PARTITION BY id ORDER BY updated_on) AS pa, lag(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS pu FROM v)
SELECT id, pu AS true_version, updated_on AS false_version FROM n WHERE pa AND NOT arrest
