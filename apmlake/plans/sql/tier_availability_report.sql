-- When each tier was last seen, and the node count it reported then.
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
SELECT t.id AS tier_id, t.app_id, t.name AS tier_name, epoch_ms(s.last_ms) AS last_seen_tier,
       s.last_value AS last_seen_tier_node_count
FROM tiers t
LEFT JOIN applications a ON t.app_id = a.id
LEFT JOIN seen s ON s.metric_app = a.name
  AND s.metric_path = 'Application Infrastructure Performance|' || t.name || '|Agent|'
      || CASE WHEN t.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END || '|Availability'
