WITH f AS (
  SELECT * FROM lake_incidents WHERE id IS NOT NULL AND updated_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY db_updated) = 1),
n AS (SELECT *, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS nxt FROM f)
SELECT id, nxt IS NULL AS is_active, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location,
       CASE WHEN nxt IS NULL THEN TIMESTAMP '2099-12-31 00:00:00' ELSE nxt - INTERVAL 1 SECOND END AS record_expr_date
FROM n
