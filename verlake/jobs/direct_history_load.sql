WITH typed AS (
SELECT
  try_cast(id AS BIGINT) AS id, case_number, try_cast(date AS TIMESTAMP) AS date, block, iucr, primary_type, description, location_description,
  CASE lower(arrest) WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
  CASE lower(domestic) WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
  beat, district, ward, community_area, fbi_code,
  CASE WHEN regexp_full_match(x_coordinate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(x_coordinate AS DOUBLE) END AS x_coordinate,
  CASE WHEN regexp_full_match(y_coordinate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(y_coordinate AS DOUBLE) END AS y_coordinate,
  try_cast(year AS BIGINT) AS year, try_cast(updated_on AS TIMESTAMP) AS updated_on,
  CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(latitude AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(longitude AS DOUBLE) END AS longitude,
  CASE WHEN location IS NULL THEN NULL ELSE replace(replace(replace(replace(replace(replace(replace(to_json(location), '"latitude":null,', ''), ',"latitude":null', ''), '"longitude":null,', ''), ',"longitude":null', ''), '"human_address":null,', ''), ',"human_address":null', ''), '{"human_address":null}', '{}') END AS location,
  pulled_at
FROM feed_records
WHERE regexp_full_match(id, '[+-]?[0-9]+') AND regexp_full_match(year, '[+-]?[0-9]+')
  AND try_cast(updated_on AS TIMESTAMP) IS NOT NULL AND (date IS NULL OR try_cast(date AS TIMESTAMP) IS NOT NULL)),
v AS (
SELECT * EXCLUDE (pulled_at) FROM typed
QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY pulled_at) = 1)
SELECT *,
  CASE WHEN arrest AND lag(arrest) OVER w IS NOT true THEN updated_on::DATE END AS arrest_date,
  lead(id) OVER w IS NULL AS is_active
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_on)
