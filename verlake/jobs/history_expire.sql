WITH mx AS (SELECT id, max(updated_on) AS newest FROM incident_current GROUP BY id),
old AS (
  SELECT h.id, CASE WHEN mx.newest > h.updated_on THEN false ELSE h.is_active END AS is_active, h.case_number, h.date, h.block, h.iucr, h.primary_type, h.description, h.location_description, h.arrest, h.domestic, h.beat, h.district, h.ward, h.community_area, h.fbi_code, h.x_coordinate, h.y_coordinate, h.year, h.updated_on, h.latitude, h.longitude, h.location,
         CASE WHEN mx.newest > h.updated_on THEN mx.newest - INTERVAL 1 SECOND ELSE h.record_expr_date END AS record_expr_date
  FROM incident_history h LEFT JOIN mx ON h.id = mx.id)
SELECT * FROM old
UNION ALL
SELECT id, true, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, TIMESTAMP '2099-12-31 00:00:00'
FROM incident_current c WHERE NOT EXISTS (SELECT 1 FROM incident_history h WHERE h.id = c.id)
