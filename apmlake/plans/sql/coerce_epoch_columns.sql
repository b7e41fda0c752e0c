-- Violation epoch columns as timestamps; out-of-range values are null.
SELECT id, CASE WHEN startTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(startTimeInMillis) END AS startTime, CASE WHEN detectedTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(detectedTimeInMillis) END AS detectedTime,
       CASE WHEN endTimeInMillis BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(endTimeInMillis) END AS endTime
FROM violations
