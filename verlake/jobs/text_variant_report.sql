WITH l AS (
SELECT 'primary_type' AS column_name, primary_type AS raw FROM feed_records WHERE primary_type IS NOT NULL
UNION ALL
SELECT 'description' AS column_name, description AS raw FROM feed_records WHERE description IS NOT NULL
UNION ALL
SELECT 'location_description' AS column_name, location_description AS raw FROM feed_records WHERE location_description IS NOT NULL
UNION ALL
SELECT 'block' AS column_name, block AS raw FROM feed_records WHERE block IS NOT NULL)
SELECT column_name, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS normal_form, count(DISTINCT raw)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM l GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2
