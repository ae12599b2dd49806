WITH nv AS (SELECT id, updated_on, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS nxt
       FROM (SELECT DISTINCT id, updated_on FROM arrest_history WHERE updated_on IS NOT NULL))
SELECT h.id, h.is_active, h.case_number, h.date, h.block, h.iucr, h.primary_type, h.description, h.location_description, h.arrest, h.domestic, h.beat, h.district, h.ward, h.community_area, h.fbi_code, CAST(trunc(h.x_coordinate) AS BIGINT) AS x_coordinate, CAST(trunc(h.y_coordinate) AS BIGINT) AS y_coordinate, h.year, h.updated_on, h.latitude, h.longitude, CASE WHEN coalesce(CASE WHEN json_valid(h.location) THEN json_type(h.location) END = 'OBJECT', false) THEN {'latitude': CASE WHEN (regexp_full_match(json_extract_string(h.location, '$.latitude'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR json_extract_string(h.location, '$.latitude') = 'NaN') THEN try_cast(json_extract_string(h.location, '$.latitude') AS DOUBLE) END, 'longitude': CASE WHEN (regexp_full_match(json_extract_string(h.location, '$.longitude'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR json_extract_string(h.location, '$.longitude') = 'NaN') THEN try_cast(json_extract_string(h.location, '$.longitude') AS DOUBLE) END, 'human_address': CASE WHEN coalesce(CASE WHEN json_valid(json_extract_string(h.location, '$.human_address')) THEN json_type(json_extract_string(h.location, '$.human_address')) END = 'OBJECT', false) THEN {'address': json_extract_string(json_extract_string(h.location, '$.human_address'), '$.address'), 'city': json_extract_string(json_extract_string(h.location, '$.human_address'), '$.city'), 'state': json_extract_string(json_extract_string(h.location, '$.human_address'), '$.state'), 'zip': json_extract_string(json_extract_string(h.location, '$.human_address'), '$.zip')} ELSE NULL::STRUCT(address VARCHAR, city VARCHAR, state VARCHAR, zip VARCHAR) END} END AS location, CASE WHEN h.is_active THEN TIMESTAMP '2099-12-31 00:00:00' ELSE nv.nxt - INTERVAL 1 SECOND END AS record_expr_date
FROM arrest_history h LEFT JOIN nv ON h.id = nv.id AND h.updated_on = nv.updated_on
