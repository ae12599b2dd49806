WITH p AS (
SELECT primary_type, floor(x_coordinate / 1000)::INT AS cx, floor(y_coordinate / 1000)::INT AS cy
FROM (SELECT * FROM incident_current QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1)
WHERE primary_type IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0),
b AS (SELECT min(cx) AS x0, max(cx) AS x1, min(cy) AS y0, max(cy) AS y1 FROM p),
area AS (SELECT x.x AS cx, y.y AS cy FROM b, LATERAL (SELECT unnest(range(x0, x1 + 1)) AS x) x, LATERAL (SELECT unnest(range(y0, y1 + 1)) AS y) y),
c AS (
SELECT t.primary_type, area.cx, area.cy, count(p.cx) AS n
FROM (SELECT DISTINCT primary_type FROM p) t CROSS JOIN area
LEFT JOIN p ON p.primary_type = t.primary_type AND p.cx = area.cx AND p.cy = area.cy GROUP BY ALL),
s AS (SELECT primary_type, count(*)::DOUBLE AS n, avg(n) AS m, stddev_pop(n) AS s FROM c GROUP BY ALL),
near AS (
SELECT c.primary_type, c.cx, c.cy, c.n AS incidents, sum(o.n)::BIGINT AS nearby, count(*)::DOUBLE AS w
FROM c JOIN c o ON o.primary_type = c.primary_type AND o.cx BETWEEN c.cx - 1 AND c.cx + 1 AND o.cy BETWEEN c.cy - 1 AND c.cy + 1
WHERE c.n > 0 GROUP BY ALL)
SELECT primary_type, cx::INT AS cell_x, cy::INT AS cell_y, incidents, nearby,
  (nearby - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS score
FROM near JOIN s USING (primary_type)
