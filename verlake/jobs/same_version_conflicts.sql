SELECT id, updated_on, count(DISTINCT {'id': id, 'case_number': case_number, 'date': date, 'block': block, 'iucr': iucr, 'primary_type': primary_type, 'description': description, 'location_description': location_description, 'arrest': arrest, 'domestic': domestic, 'beat': beat, 'district': district, 'ward': ward, 'community_area': community_area, 'fbi_code': fbi_code, 'x_coordinate': x_coordinate, 'y_coordinate': y_coordinate, 'year': year, 'updated_on': updated_on, 'latitude': latitude, 'longitude': longitude, 'location': location})::BIGINT AS payloads, count(*)::BIGINT AS rows,
       min(pulled_at) AS first_pulled, max(pulled_at) AS last_pulled
FROM feed_records WHERE id IS NOT NULL AND updated_on IS NOT NULL
GROUP BY id, updated_on HAVING count(DISTINCT {'id': id, 'case_number': case_number, 'date': date, 'block': block, 'iucr': iucr, 'primary_type': primary_type, 'description': description, 'location_description': location_description, 'arrest': arrest, 'domestic': domestic, 'beat': beat, 'district': district, 'ward': ward, 'community_area': community_area, 'fbi_code': fbi_code, 'x_coordinate': x_coordinate, 'y_coordinate': y_coordinate, 'year': year, 'updated_on': updated_on, 'latitude': latitude, 'longitude': longitude, 'location': location}) >= 2
