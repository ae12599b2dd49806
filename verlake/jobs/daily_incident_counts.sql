SELECT CAST(date AS DATE) AS day, primary_type, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE arrest)::BIGINT AS arrests, count(*) FILTER (WHERE domestic)::BIGINT AS domestic
FROM (SELECT * FROM incident_current QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1) GROUP BY 1, 2
