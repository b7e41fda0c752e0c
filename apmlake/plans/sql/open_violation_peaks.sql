-- Most violations open at once per application, when first, and for how long any was open.
WITH v AS (
  SELECT app_id, id, min(startTimeInMillis) AS s, max(endTimeInMillis) AS e, bool_and(incidentStatus = 'OPEN') AS open FROM violations GROUP BY ALL),
i AS (
  SELECT app_id, s, least(CASE WHEN e > 0 THEN e WHEN open THEN epoch_ms(TIMESTAMP '2026-03-15') END, epoch_ms(TIMESTAMP '2026-03-15')) AS e
  FROM v WHERE e > 0 OR open),
k AS (SELECT * FROM i WHERE s > 0 AND e > s),
c AS (
  SELECT app_id, t, sum(sum(d)) OVER (PARTITION BY app_id ORDER BY t) AS n, lead(t) OVER (PARTITION BY app_id ORDER BY t) AS following
  FROM (SELECT app_id, s AS t, 1 AS d FROM k UNION ALL SELECT app_id, e, -1 FROM k) GROUP BY app_id, t)
SELECT app_id, (SELECT count(*) FROM k WHERE k.app_id = c.app_id) AS violations, max(n)::BIGINT AS peak_open,
       arg_min(t, (-n, t)) AS peak_ms, sum(following - t) FILTER (n > 0)::BIGINT AS violated_ms
FROM c GROUP BY app_id
