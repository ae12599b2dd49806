SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location FROM incident_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_active DESC NULLS LAST, updated_on DESC NULLS LAST) = 1
