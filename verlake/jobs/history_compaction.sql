WITH v AS (
  SELECT * FROM incident_history WHERE updated_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY is_active DESC NULLS LAST) = 1),
p AS (SELECT *, {'id': id, 'case_number': case_number, 'date': date, 'block': block, 'iucr': iucr, 'primary_type': primary_type, 'description': description, 'location_description': location_description, 'arrest': arrest, 'domestic': domestic, 'beat': beat, 'district': district, 'ward': ward, 'community_area': community_area, 'fbi_code': fbi_code, 'x_coordinate': x_coordinate, 'y_coordinate': y_coordinate, 'year': year, 'latitude': latitude, 'longitude': longitude, 'location': location} AS pl FROM v),
d AS (SELECT *, lag(pl) OVER (PARTITION BY id ORDER BY updated_on) AS prev_pl,
             row_number() OVER (PARTITION BY id ORDER BY updated_on) AS rn FROM p),
k AS (SELECT * FROM d WHERE rn = 1 OR pl IS DISTINCT FROM prev_pl),
n AS (SELECT *, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS nxt FROM k)
SELECT id, nxt IS NULL AS is_active, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location,
       CASE WHEN nxt IS NULL THEN TIMESTAMP '2099-12-31 00:00:00' ELSE nxt - INTERVAL 1 SECOND END AS record_expr_date
FROM n
