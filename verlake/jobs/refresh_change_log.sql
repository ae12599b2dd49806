WITH s AS (
  SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location FROM lake_incidents
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, db_updated ASC) = 1),
nc AS (
  SELECT
    CASE WHEN s.updated_on > c.updated_on THEN s.id ELSE c.id END AS id,
    CASE WHEN s.updated_on > c.updated_on THEN s.case_number ELSE c.case_number END AS case_number,
    CASE WHEN s.updated_on > c.updated_on THEN s.date ELSE c.date END AS date,
    CASE WHEN s.updated_on > c.updated_on THEN s.block ELSE c.block END AS block,
    CASE WHEN s.updated_on > c.updated_on THEN s.iucr ELSE c.iucr END AS iucr,
    CASE WHEN s.updated_on > c.updated_on THEN s.primary_type ELSE c.primary_type END AS primary_type,
    CASE WHEN s.updated_on > c.updated_on THEN s.description ELSE c.description END AS description,
    CASE WHEN s.updated_on > c.updated_on THEN s.location_description ELSE c.location_description END AS location_description,
    CASE WHEN s.updated_on > c.updated_on THEN s.arrest ELSE c.arrest END AS arrest,
    CASE WHEN s.updated_on > c.updated_on THEN s.domestic ELSE c.domestic END AS domestic,
    CASE WHEN s.updated_on > c.updated_on THEN s.beat ELSE c.beat END AS beat,
    CASE WHEN s.updated_on > c.updated_on THEN s.district ELSE c.district END AS district,
    CASE WHEN s.updated_on > c.updated_on THEN s.ward ELSE c.ward END AS ward,
    CASE WHEN s.updated_on > c.updated_on THEN s.community_area ELSE c.community_area END AS community_area,
    CASE WHEN s.updated_on > c.updated_on THEN s.fbi_code ELSE c.fbi_code END AS fbi_code,
    CASE WHEN s.updated_on > c.updated_on THEN s.x_coordinate ELSE c.x_coordinate END AS x_coordinate,
    CASE WHEN s.updated_on > c.updated_on THEN s.y_coordinate ELSE c.y_coordinate END AS y_coordinate,
    CASE WHEN s.updated_on > c.updated_on THEN s.year ELSE c.year END AS year,
    CASE WHEN s.updated_on > c.updated_on THEN s.updated_on ELSE c.updated_on END AS updated_on,
    CASE WHEN s.updated_on > c.updated_on THEN s.latitude ELSE c.latitude END AS latitude,
    CASE WHEN s.updated_on > c.updated_on THEN s.longitude ELSE c.longitude END AS longitude,
    CASE WHEN s.updated_on > c.updated_on THEN s.location ELSE c.location END AS location
  FROM incident_current c LEFT JOIN s ON c.id = s.id
  UNION ALL
  SELECT s.id, s.case_number, s.date, s.block, s.iucr, s.primary_type, s.description, s.location_description, s.arrest, s.domestic, s.beat, s.district, s.ward, s.community_area, s.fbi_code, s.x_coordinate, s.y_coordinate, s.year, s.updated_on, s.latitude, s.longitude, s.location FROM s WHERE NOT EXISTS (SELECT 1 FROM incident_current c WHERE c.id = s.id)),
mx AS (SELECT id, max(updated_on) AS newest FROM nc GROUP BY id),
h AS (SELECT h.*, mx.newest, coalesce(mx.newest > h.updated_on, false) AS sup FROM incident_history h LEFT JOIN mx ON h.id = mx.id)
SELECT id, updated_on, CASE WHEN is_active THEN 'closed' ELSE 'expiry_rewritten' END AS change
FROM h WHERE sup AND (is_active OR record_expr_date IS DISTINCT FROM newest - INTERVAL 1 SECOND)
UNION ALL
SELECT id, updated_on, 'inserted'
FROM nc WHERE NOT EXISTS (SELECT 1 FROM incident_history h2 WHERE h2.id = nc.id AND h2.updated_on = nc.updated_on)
