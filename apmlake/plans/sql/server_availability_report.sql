-- When each server was last seen by its machine agent.
-- Look-back [2026-03-14 23:00, 2026-03-15 00:00) UTC in epoch ms.
WITH pts AS (
  SELECT metric_app, metric_path, startTimeInMillis AS t, current
  FROM metric_points
  WHERE startTimeInMillis >= 1773529200000 AND startTimeInMillis < 1773532800000
    AND startTimeInMillis <> 0 AND metricName <> 'METRIC DATA NOT FOUND'
),
seen AS (
  SELECT metric_app, metric_path, t AS last_ms, current AS last_value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric_app, metric_path
                                 ORDER BY t DESC, current DESC NULLS LAST) AS rn FROM pts)
  WHERE rn = 1
)
SELECT v.id, v.name, v.hostId, epoch_ms(s.last_ms) AS last_seen_server
FROM servers v
LEFT JOIN seen s ON s.metric_app = 'Server & Infrastructure Monitoring'
  AND s.metric_path = 'Application Infrastructure Performance|Root\|' || array_to_string(v.hierarchy, '\|')
      || '|Individual Nodes|' || v.hostId || '|Hardware Resources|'
      || CASE WHEN v.type IS NOT DISTINCT FROM 'PHYSICAL' THEN 'Machine|Availability' ELSE 'CPU|%Busy' END
