SELECT id, updated_on, db_updated,
  CASE WHEN id IS NULL THEN 'missing_id' WHEN id = 0 THEN 'zero_id' END AS violation
FROM lake_incidents
WHERE id IS NULL OR id = 0
