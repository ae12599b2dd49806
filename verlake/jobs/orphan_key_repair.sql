WITH s AS (SELECT id, max(updated_on) AS newest FROM incident_history GROUP BY id HAVING NOT bool_or(is_active))
SELECT h.id, CASE WHEN h.updated_on = s.newest THEN true ELSE h.is_active END AS is_active, h.case_number, h.date, h.block, h.iucr, h.primary_type, h.description, h.location_description, h.arrest, h.domestic, h.beat, h.district, h.ward, h.community_area, h.fbi_code, h.x_coordinate, h.y_coordinate, h.year, h.updated_on, h.latitude, h.longitude, h.location,
       CASE WHEN h.updated_on = s.newest THEN TIMESTAMP '2099-12-31 00:00:00' ELSE h.record_expr_date END AS record_expr_date
FROM incident_history h LEFT JOIN s ON h.id = s.id
