SELECT district, year, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE arrest)::BIGINT AS arrests,
       count(*) FILTER (WHERE arrest IS NULL)::BIGINT AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE arrest IS NULL) > 0
            THEN (count(*) FILTER (WHERE arrest))::DOUBLE / (count(*) - count(*) FILTER (WHERE arrest IS NULL)) END AS rate
FROM (SELECT * FROM incident_current QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1) GROUP BY 1, 2
