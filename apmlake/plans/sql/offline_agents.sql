-- Nodes with no valid point in the look-back, with the last valid time before as_of.
WITH ever AS (
  SELECT metric_app, metric_path, max(startTimeInMillis) AS last_ms
  FROM metric_points
  WHERE startTimeInMillis < 1773532800000 AND startTimeInMillis <> 0
    AND metricName <> 'METRIC DATA NOT FOUND'
  GROUP BY metric_app, metric_path
)
SELECT n.id AS node_id, n.app_id, n.name AS node_name, epoch_ms(e.last_ms) AS last_ever,
       ((1773532800000 - e.last_ms) // 60000)::BIGINT AS minutes_silent
FROM nodes n
LEFT JOIN applications a ON n.app_id = a.id
LEFT JOIN ever e ON e.metric_app = a.name
  AND e.metric_path = 'Application Infrastructure Performance|' || n.tierName || '|Individual Nodes|'
      || n.name || '|Agent|'
      || CASE WHEN n.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END || '|Availability'
WHERE e.last_ms IS NULL OR e.last_ms < 1773529200000
