-- When each node's agent was last seen.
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
SELECT n.id AS node_id, n.app_id, n.name AS node_name, epoch_ms(s.last_ms) AS last_seen_node
FROM nodes n
LEFT JOIN applications a ON n.app_id = a.id
LEFT JOIN seen s ON s.metric_app = a.name
  AND s.metric_path = 'Application Infrastructure Performance|' || n.tierName || '|Individual Nodes|'
      || n.name || '|Agent|'
      || CASE WHEN n.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END || '|Availability'
