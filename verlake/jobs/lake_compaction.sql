SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, db_updated FROM lake_incidents
QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY db_updated) = 1
