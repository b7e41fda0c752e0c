-- Events inside the look-back [as_of - 60 min, as_of).
SELECT id, app_id, eventTime, "type", severity, fetched_at FROM app_events
WHERE eventTime >= 1773529200000 AND eventTime < 1773532800000
