WITH good AS (
SELECT *, CASE WHEN id IS NULL THEN 0 ELSE try_cast(id AS BIGINT) END AS k, try_cast(updated_on AS TIMESTAMP) AS v, CAST(pulled_at AS DATE) AS run
FROM feed_records
WHERE try_cast(updated_on AS TIMESTAMP) IS NOT NULL AND (CASE WHEN (x_coordinate IS NOT NULL AND NOT regexp_full_match(x_coordinate, '[+-]?[0-9]+')) OR (y_coordinate IS NOT NULL AND NOT regexp_full_match(y_coordinate, '[+-]?[0-9]+')) OR (id IS NOT NULL AND NOT regexp_full_match(id, '[+-]?[0-9]+')) OR (year IS NOT NULL AND NOT regexp_full_match(year, '[+-]?[0-9]+')) THEN 'bad_integer' WHEN location.human_address IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(location.human_address) THEN json_type(location.human_address) END = 'OBJECT', false) THEN 'bad_address' END) IS NULL
)
SELECT
  CASE WHEN id IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END END AS id,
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
  CASE WHEN x_coordinate IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(x_coordinate, '[+-]?[0-9]+') THEN try_cast(x_coordinate AS BIGINT) END END AS x_coordinate,
  CASE WHEN y_coordinate IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(y_coordinate, '[+-]?[0-9]+') THEN try_cast(y_coordinate AS BIGINT) END END AS y_coordinate,
  CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN try_cast(year AS BIGINT) END AS year,
  try_cast(updated_on AS TIMESTAMP) AS updated_on,
  CASE WHEN latitude IS NULL THEN 0.0 ELSE CASE WHEN (regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR latitude = 'NaN') THEN try_cast(latitude AS DOUBLE) END END AS latitude,
  CASE WHEN longitude IS NULL THEN 0.0 ELSE CASE WHEN (regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR longitude = 'NaN') THEN try_cast(longitude AS DOUBLE) END END AS longitude,
  CASE WHEN location IS NULL THEN {'latitude': NULL::DOUBLE, 'longitude': NULL::DOUBLE, 'human_address': NULL::STRUCT(address VARCHAR, city VARCHAR, state VARCHAR, zip VARCHAR)} ELSE {'latitude': CASE WHEN (regexp_full_match(location.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR location.latitude = 'NaN') THEN try_cast(location.latitude AS DOUBLE) END, 'longitude': CASE WHEN (regexp_full_match(location.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR location.longitude = 'NaN') THEN try_cast(location.longitude AS DOUBLE) END, 'human_address': CASE WHEN location.human_address IS NULL OR NOT coalesce(CASE WHEN json_valid(location.human_address) THEN json_type(location.human_address) END = 'OBJECT', false) THEN NULL::STRUCT(address VARCHAR, city VARCHAR, state VARCHAR, zip VARCHAR) ELSE {'address': json_extract_string(location.human_address, '$.address'), 'city': json_extract_string(location.human_address, '$.city'), 'state': json_extract_string(location.human_address, '$.state'), 'zip': json_extract_string(location.human_address, '$.zip')} END} END AS location,
  CAST((SELECT max(CAST(pulled_at AS DATE)) FROM feed_records) AS TIMESTAMP) + INTERVAL 21 HOUR + INTERVAL 30 MINUTE AS db_updated
FROM good
WHERE NOT EXISTS (SELECT 1 FROM lake_incidents l WHERE l.id = k AND l.updated_on = v)
QUALIFY run = min(run) OVER (PARTITION BY k, v)
