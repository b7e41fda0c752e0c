-- Distinct events per application, UTC day, type and severity.
SELECT app_id, CAST(epoch_ms(eventTime) AS DATE) AS day, "type", severity, count(DISTINCT id) AS events
FROM app_events GROUP BY ALL
