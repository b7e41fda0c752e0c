-- The report's server table: every server with when its machine agent was last
-- seen (12-hour UTC text); columns in code-point order, null text as empty text.
-- Look-back [2026-03-14 23:00, 2026-03-15 00:00) UTC.
WITH pts AS (
  SELECT metric_app, metric_path, startTimeInMillis AS t, current
  FROM metric_points
  WHERE startTimeInMillis >= 1773529200000 AND startTimeInMillis < 1773532800000
    AND startTimeInMillis <> 0 AND metricName <> 'METRIC DATA NOT FOUND'
),
seen AS (
  SELECT metric_app, metric_path, max(t) AS last_ms FROM pts GROUP BY metric_app, metric_path
)
SELECT coalesce(strftime(epoch_ms(s.last_ms), '%m/%d/%Y %I:%M:%S %p'), '') AS "Last Seen Server",
       coalesce(v.agentConfig, '') AS agentConfig, coalesce(v.controllerConfig, '') AS controllerConfig,
       coalesce(v.cpus, '') AS cpus, v.hierarchy, coalesce(v.hostId, '') AS hostId, v.id, v.memory,
       coalesce(v.name, '') AS "name", v.properties, coalesce(v."type", '') AS "type",
       coalesce(v.volumes, '') AS volumes
FROM servers v
LEFT JOIN seen s ON s.metric_app = 'Server & Infrastructure Monitoring'
  AND s.metric_path = 'Application Infrastructure Performance|Root\|' || array_to_string(v.hierarchy, '\|')
      || '|Individual Nodes|' || v.hostId || '|Hardware Resources|'
      || CASE WHEN v.type IS NOT DISTINCT FROM 'PHYSICAL' THEN 'Machine|Availability' ELSE 'CPU|%Busy' END
