-- Current state of every violation.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at DESC) AS rn
                 FROM violations) WHERE rn = 1)
SELECT app_id, id, incidentStatus, incidentStatus = 'OPEN' AS is_open,
       CASE WHEN endTimeInMillis IN (0, -1) THEN NULL ELSE CASE WHEN endTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(endTimeInMillis) END END AS end_time,
       fetched_at
FROM latest
