SELECT id, updated_on, pulled_at, copies FROM (
  SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, pulled_at, count(*)::BIGINT AS copies FROM feed_records GROUP BY id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, pulled_at HAVING count(*) >= 2)
