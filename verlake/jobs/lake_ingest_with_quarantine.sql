WITH p AS (SELECT (SELECT max(CAST(pulled_at AS DATE)) FROM feed_records) AS as_of),
w AS (SELECT f.*, CASE WHEN (f.x_coordinate IS NOT NULL AND NOT regexp_full_match(f.x_coordinate, '[+-]?[0-9]+')) OR (f.y_coordinate IS NOT NULL AND NOT regexp_full_match(f.y_coordinate, '[+-]?[0-9]+')) OR (f.id IS NOT NULL AND NOT regexp_full_match(f.id, '[+-]?[0-9]+')) OR (f.year IS NOT NULL AND NOT regexp_full_match(f.year, '[+-]?[0-9]+')) THEN 'bad_integer' WHEN f.location.human_address IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(f.location.human_address) THEN json_type(f.location.human_address) END = 'OBJECT', false) THEN 'bad_address' END AS reason FROM feed_records f, p
      WHERE CAST(f.pulled_at AS DATE) = p.as_of AND try_cast(f.updated_on AS TIMESTAMP) >= p.as_of - INTERVAL 3 DAY)
SELECT id, updated_on, pulled_at, reason FROM w WHERE reason IS NOT NULL
