SELECT id, true AS is_active, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, TIMESTAMP '2099-12-31 00:00:00' AS record_expr_date
FROM incident_current c
WHERE NOT EXISTS (SELECT 1 FROM incident_history h WHERE h.id = c.id AND h.updated_on = c.updated_on)
