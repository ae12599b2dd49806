SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, pulled_at
FROM feed_records
WHERE try_cast(updated_on AS TIMESTAMP) >= (SELECT max(CAST(pulled_at AS DATE)) FROM feed_records) - INTERVAL 8 DAY
