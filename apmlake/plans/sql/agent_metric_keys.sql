-- Availability series key and request route of every tier and node.
WITH k AS (
  SELECT 'tier' AS level, t.id AS entity_id, t.app_id, a.name AS metric_app,
         'Application Infrastructure Performance|' || t.name || '|Agent|'
         || CASE WHEN t.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END
         || '|Availability' AS metric_path
  FROM tiers t LEFT JOIN applications a ON t.app_id = a.id
  UNION ALL
  SELECT 'node', n.id, n.app_id, a.name,
         'Application Infrastructure Performance|' || n.tierName || '|Individual Nodes|' || n.name || '|Agent|'
         || CASE WHEN n.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END
         || '|Availability'
  FROM nodes n LEFT JOIN applications a ON n.app_id = a.id)
SELECT *, '/controller/rest/applications/' || replace(url_encode(metric_app), '%2F', '/')
          || '/metric-data?metric-path=' || replace(url_encode(metric_path), '%2F', '/')
          || '&time-range-type=BEFORE_NOW&duration-in-mins=60&rollup=false&output=json' AS route
FROM k
