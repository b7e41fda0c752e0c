-- Catalog events with severity WARN or ERROR in the look-back, earliest copy per (app_id, id).
WITH sel AS (
  SELECT * FROM app_events
  WHERE eventTime >= 1773529200000 AND eventTime < 1773532800000
    AND severity IN ('WARN', 'ERROR') AND "type" IN ('APPLICATION_ERROR', 'APPLICATION_DEPLOYMENT', 'APPLICATION_CONFIG_CHANGE', 'CUSTOM',
  'DIAGNOSTIC_SESSION', 'ERROR_DIAGNOSTIC_SESSION', 'SLOW_DIAGNOSTIC_SESSION', 'DEADLOCK', 'MEMORY_LEAK_DIAGNOSTICS',
  'BACKEND_DISCOVERED', 'SERVICE_ENDPOINT_DISCOVERED', 'AGENT_EVENT', 'AGENT_STATUS', 'AGENT_CONFIGURATION',
  'POLICY_OPEN_WARNING', 'POLICY_OPEN_CRITICAL', 'POLICY_CLOSE_WARNING', 'POLICY_CLOSE_CRITICAL')),
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at) AS rn FROM sel)
  WHERE rn = 1)
SELECT app_id, id AS event_id, epoch_ms(eventTime) AS eventTime, "type", severity FROM first_rows
