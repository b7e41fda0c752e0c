-- Violations of the look-back, or still open, in their latest state.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at DESC) AS rn
                 FROM violations) WHERE rn = 1)
SELECT app_id, id AS violation_id, "name", severity, incidentStatus,
       CASE WHEN startTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(startTimeInMillis) END AS startTime, CASE WHEN detectedTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(detectedTimeInMillis) END AS detectedTime,
       CASE WHEN endTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(endTimeInMillis) END AS endTime
FROM latest
WHERE (startTimeInMillis >= 1773529200000 AND startTimeInMillis < 1773532800000)
   OR (endTimeInMillis = 0 AND startTimeInMillis < 1773532800000)
