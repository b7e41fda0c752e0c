-- The report's tier table: every tier with when it was last seen (12-hour UTC
-- text) and the node count it reported then; columns in code-point order, null
-- text as empty text. Look-back [2026-03-14 23:00, 2026-03-15 00:00) UTC.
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
SELECT coalesce(strftime(epoch_ms(s.last_ms), '%m/%d/%Y %I:%M:%S %p'), '') AS "Last Seen Tier",
       s.last_value AS "Last Seen Tier - Node Count",
       coalesce(t.agentType, '') AS agentType, t.app_id, coalesce(t.description, '') AS description,
       t.id, coalesce(t.name, '') AS "name", t.numberOfNodes, coalesce(t."type", '') AS "type"
FROM tiers t
LEFT JOIN applications a ON t.app_id = a.id
LEFT JOIN seen s ON s.metric_app = a.name
  AND s.metric_path = 'Application Infrastructure Performance|' || t.name || '|Agent|'
      || CASE WHEN t.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END || '|Availability'
