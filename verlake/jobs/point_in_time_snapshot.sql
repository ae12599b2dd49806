WITH p AS (SELECT max(updated_on) - INTERVAL 10 DAY AS at FROM incident_history)
SELECT id, is_active, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, record_expr_date FROM incident_history, p
WHERE updated_on IS NOT NULL AND updated_on <= p.at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, is_active DESC NULLS LAST) = 1
