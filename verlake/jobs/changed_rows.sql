WITH p AS (SELECT coalesce((SELECT max(pd) FROM (SELECT CAST(pulled_at AS DATE) AS pd, count(*) FILTER (WHERE try_cast(updated_on AS TIMESTAMP) >= CAST(pulled_at AS DATE) - INTERVAL 2 DAY AND (CASE WHEN id IS NULL OR NOT regexp_full_match(id, '[+-]?[0-9]+') THEN 'missing_key' WHEN year IS NULL OR NOT regexp_full_match(year, '[+-]?[0-9]+') THEN 'bad_year' END) IS NOT NULL) AS bad FROM feed_records GROUP BY 1) WHERE bad = 0), (SELECT max(CAST(pulled_at AS DATE)) FROM feed_records)) AS as_of),
w AS (SELECT f.* FROM feed_records f, p
      WHERE (CASE WHEN f.id IS NULL OR NOT regexp_full_match(f.id, '[+-]?[0-9]+') THEN 'missing_key' WHEN f.year IS NULL OR NOT regexp_full_match(f.year, '[+-]?[0-9]+') THEN 'bad_year' END) IS NULL AND CAST(f.pulled_at AS DATE) = p.as_of AND try_cast(f.updated_on AS TIMESTAMP) >= p.as_of - INTERVAL 2 DAY),
b AS (SELECT CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END AS id,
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
  CASE WHEN location IS NULL THEN NULL ELSE replace(replace(replace(replace(replace(replace(replace(to_json(location), '"latitude":null,', ''), ',"latitude":null', ''), '"longitude":null,', ''), ',"longitude":null', ''), '"human_address":null,', ''), ',"human_address":null', ''), '{"human_address":null}', '{}') END AS location FROM w
      QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END ORDER BY try_cast(updated_on AS TIMESTAMP) DESC) = 1),
act AS (SELECT id, max(updated_on) AS newest, count(*) FILTER (WHERE updated_on IS NULL) AS nulls,
               arg_max_null(arrest, updated_on) AS prev_arrest
        FROM arrest_history WHERE is_active GROUP BY id),
cls AS (SELECT b.*, a.prev_arrest,
               CASE WHEN a.id IS NULL THEN 'new' WHEN a.nulls = 0 AND b.updated_on > a.newest THEN 'changed' END AS kind
        FROM b LEFT JOIN act a ON b.id = a.id)
SELECT id, updated_on, arrest, prev_arrest FROM cls WHERE kind = 'changed'
