SELECT
  CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END AS id,
  case_number AS case_number,
  try_cast(date AS TIMESTAMP) AS date,
  block AS block,
  iucr AS iucr,
  primary_type AS primary_type,
  description AS description,
  location_description AS location_description,
  CASE lower(arrest) WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
  CASE lower(domestic) WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
  beat AS beat,
  district AS district,
  ward AS ward,
  community_area AS community_area,
  fbi_code AS fbi_code,
  CASE WHEN regexp_full_match(x_coordinate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(x_coordinate AS DOUBLE) END AS x_coordinate,
  CASE WHEN regexp_full_match(y_coordinate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(y_coordinate AS DOUBLE) END AS y_coordinate,
  CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN try_cast(year AS BIGINT) END AS year,
  try_cast(updated_on AS TIMESTAMP) AS updated_on,
  CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(latitude AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(longitude AS DOUBLE) END AS longitude,
  CASE WHEN location IS NULL THEN NULL ELSE replace(replace(replace(replace(replace(replace(replace(to_json(location), '"latitude":null,', ''), ',"latitude":null', ''), '"longitude":null,', ''), ',"longitude":null', ''), '"human_address":null,', ''), ',"human_address":null', ''), '{"human_address":null}', '{}') END AS location
FROM feed_records
WHERE (CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[+-]?[0-9]+') THEN 'missing_key' WHEN year IS NULL OR NOT regexp_full_match(year, '[+-]?[0-9]+') THEN 'bad_year' END) IS NULL
