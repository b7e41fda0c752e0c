-- Resolved violations per application and rule, with mean and longest minutes.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at DESC) AS rn
                 FROM violations) WHERE rn = 1)
SELECT app_id, "name", count(*) AS resolved,
       avg((endTimeInMillis - startTimeInMillis) / 60000.0) AS mean_minutes,
       max((endTimeInMillis - startTimeInMillis) / 60000.0) AS max_minutes
FROM latest
WHERE incidentStatus = 'RESOLVED' AND startTimeInMillis > 0 AND endTimeInMillis >= startTimeInMillis
GROUP BY app_id, "name"
