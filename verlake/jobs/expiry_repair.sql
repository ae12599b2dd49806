WITH nv AS (SELECT id, updated_on, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS nxt
       FROM (SELECT DISTINCT id, updated_on FROM incident_history WHERE updated_on IS NOT NULL))
SELECT h.id, CASE WHEN nv.nxt IS NOT NULL THEN false ELSE h.is_active END AS is_active, h.case_number, h.date, h.block, h.iucr, h.primary_type, h.description, h.location_description, h.arrest, h.domestic, h.beat, h.district, h.ward, h.community_area, h.fbi_code, h.x_coordinate, h.y_coordinate, h.year, h.updated_on, h.latitude, h.longitude, h.location,
       CASE WHEN nv.nxt IS NOT NULL THEN nv.nxt - INTERVAL 1 SECOND ELSE h.record_expr_date END AS record_expr_date
FROM incident_history h LEFT JOIN nv ON h.id = nv.id AND h.updated_on = nv.updated_on
