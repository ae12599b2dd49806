WITH c AS (SELECT id, updated_on, {'id': id, 'case_number': case_number, 'date': date, 'block': block, 'iucr': iucr, 'primary_type': primary_type, 'description': description, 'location_description': location_description, 'arrest': arrest, 'domestic': domestic, 'beat': beat, 'district': district, 'ward': ward, 'community_area': community_area, 'fbi_code': fbi_code, 'x_coordinate': x_coordinate, 'y_coordinate': y_coordinate, 'year': year, 'updated_on': updated_on, 'latitude': latitude, 'longitude': longitude, 'location': location} AS r FROM incident_current),
h AS (SELECT id, updated_on, {'id': id, 'case_number': case_number, 'date': date, 'block': block, 'iucr': iucr, 'primary_type': primary_type, 'description': description, 'location_description': location_description, 'arrest': arrest, 'domestic': domestic, 'beat': beat, 'district': district, 'ward': ward, 'community_area': community_area, 'fbi_code': fbi_code, 'x_coordinate': x_coordinate, 'y_coordinate': y_coordinate, 'year': year, 'updated_on': updated_on, 'latitude': latitude, 'longitude': longitude, 'location': location} AS r FROM incident_history WHERE is_active),
j AS (SELECT c.id AS cid, h.id AS hid, c.r AS cr, h.r AS hr FROM c FULL OUTER JOIN h ON c.id = h.id AND c.updated_on = h.updated_on)
SELECT DISTINCT coalesce(cid, hid) AS id,
  CASE WHEN hid IS NULL THEN 'only_current' WHEN cid IS NULL THEN 'only_history' WHEN cr IS DISTINCT FROM hr THEN 'payload_differs' END AS issue
FROM j WHERE hid IS NULL OR cid IS NULL OR cr IS DISTINCT FROM hr
