SELECT CAST(pulled_at AS DATE) AS pull_date, 'id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE id IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'case_number' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE case_number IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE case_number IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE date IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE date IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'block' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE block IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE block IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'iucr' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE iucr IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE iucr IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'primary_type' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE primary_type IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE primary_type IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'description' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE description IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE description IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'location_description' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE location_description IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE location_description IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'arrest' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE arrest IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE arrest IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'domestic' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE domestic IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE domestic IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'beat' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE beat IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE beat IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'district' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE district IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE district IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'ward' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE ward IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE ward IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'community_area' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE community_area IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE community_area IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'fbi_code' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE fbi_code IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE fbi_code IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'x_coordinate' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE x_coordinate IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE x_coordinate IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'y_coordinate' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE y_coordinate IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE y_coordinate IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'year' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE year IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE year IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'updated_on' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE updated_on IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE updated_on IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'latitude' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE latitude IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'longitude' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE longitude IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
UNION ALL
SELECT CAST(pulled_at AS DATE) AS pull_date, 'location' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE location IS NULL)::BIGINT AS absent, (count(*) FILTER (WHERE location IS NULL))::DOUBLE / count(*) AS rate FROM feed_records GROUP BY 1
