SELECT id, count(DISTINCT updated_on)::BIGINT AS versions, count(*)::BIGINT AS rows,
       min(updated_on) AS first_version, max(updated_on) AS last_version,
       count(*) FILTER (WHERE is_active)::BIGINT AS active_rows
FROM incident_history GROUP BY id
