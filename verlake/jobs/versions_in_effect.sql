WITH p AS (SELECT max(updated_on) - INTERVAL 10 DAY AS s, max(updated_on) - INTERVAL 3 DAY AS e FROM incident_history),
v AS (SELECT * FROM incident_history WHERE updated_on IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY is_active DESC NULLS LAST) = 1),
n AS (SELECT *, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS valid_to FROM v)
SELECT id, is_active, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, record_expr_date, valid_to FROM n, p WHERE updated_on < p.e AND (valid_to IS NULL OR valid_to > p.s)
