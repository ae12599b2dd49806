WITH w AS (SELECT id, updated_on, bool_or(is_active) AS act, list_sort(list_distinct(list(arrest) FILTER (WHERE arrest IS NOT NULL))) AS arr
           FROM incident_history WHERE updated_on IS NOT NULL GROUP BY id, updated_on),
d AS (SELECT id, updated_on, bool_or(is_active) AS act, list_sort(list_distinct(list(arrest) FILTER (WHERE arrest IS NOT NULL))) AS arr
      FROM arrest_history WHERE updated_on IS NOT NULL GROUP BY id, updated_on),
j AS (SELECT coalesce(w.id, d.id) AS id, coalesce(w.updated_on, d.updated_on) AS updated_on,
             w.id IS NOT NULL AS in_w, d.id IS NOT NULL AS in_d, w.act AS wa, d.act AS da, coalesce(w.arr, []) AS warr, coalesce(d.arr, []) AS darr
      FROM w FULL OUTER JOIN d ON w.id = d.id AND w.updated_on = d.updated_on)
SELECT id, updated_on, 'only_warehouse' AS issue FROM j WHERE NOT in_d
UNION ALL SELECT id, updated_on, 'only_direct' FROM j WHERE NOT in_w
UNION ALL SELECT id, updated_on, 'active_differs' FROM j WHERE in_w AND in_d AND wa <> da
UNION ALL SELECT id, updated_on, 'arrest_differs' FROM j WHERE in_w AND in_d AND warr <> darr
