WITH p AS (SELECT (SELECT max(CAST(pulled_at AS DATE)) FROM feed_records) AS as_of),
w AS (SELECT f.*, CASE WHEN f.id IS NULL OR NOT regexp_full_match(f.id, '[+-]?[0-9]+') THEN 'missing_key' WHEN f.year IS NULL OR NOT regexp_full_match(f.year, '[+-]?[0-9]+') THEN 'bad_year' WHEN (f.updated_on IS NOT NULL AND try_cast(f.updated_on AS TIMESTAMP) IS NULL) OR (f.date IS NOT NULL AND try_cast(f.date AS TIMESTAMP) IS NULL) THEN 'bad_time' END AS reason FROM feed_records f, p
      WHERE CAST(f.pulled_at AS DATE) = p.as_of AND try_cast(f.updated_on AS TIMESTAMP) >= p.as_of - INTERVAL 2 DAY)
SELECT id, updated_on, pulled_at, reason FROM w WHERE reason IS NOT NULL
