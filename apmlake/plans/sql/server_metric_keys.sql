-- Availability series key and request route of every server.
WITH k AS (
  SELECT id, name, hostId, 'Server & Infrastructure Monitoring' AS metric_app,
         'Application Infrastructure Performance|Root\|' || array_to_string(hierarchy, '\|')
         || '|Individual Nodes|' || hostId || '|Hardware Resources|'
         || CASE WHEN type IS NOT DISTINCT FROM 'PHYSICAL' THEN 'Machine|Availability' ELSE 'CPU|%Busy' END AS metric_path
  FROM servers)
SELECT *, '/controller/rest/applications/' || replace(url_encode(metric_app), '%2F', '/')
          || '/metric-data?metric-path=' || replace(url_encode(metric_path), '%2F', '/')
          || '&time-range-type=BEFORE_NOW&duration-in-mins=60&rollup=false&output=json' AS route
FROM k
