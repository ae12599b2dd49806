WITH a AS (SELECT * FROM arrest_history WHERE arrest_date IS NOT NULL),
f AS (SELECT id, min(arrest_date) AS first_arrest_date FROM a GROUP BY id),
r AS (SELECT a.id, CAST(a.date AS DATE) AS incident_date FROM a JOIN f ON a.id = f.id AND a.arrest_date = f.first_arrest_date
      QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY a.updated_on ASC NULLS LAST) = 1)
SELECT f.id, r.incident_date, f.first_arrest_date, CAST(date_diff('day', r.incident_date, f.first_arrest_date) AS INTEGER) AS days
FROM f JOIN r ON f.id = r.id
