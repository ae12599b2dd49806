SELECT arrest_date, district, count(DISTINCT id)::BIGINT AS arrests, count(*)::BIGINT AS rows
FROM arrest_history WHERE arrest_date IS NOT NULL GROUP BY 1, 2
