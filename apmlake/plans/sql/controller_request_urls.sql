WITH a AS (SELECT DISTINCT id AS app_id, '/controller/rest/applications/' || id AS app FROM applications),
urls AS (
  SELECT 'applications' AS entity, CAST(NULL AS BIGINT) AS app_id, '/controller/rest/applications?output=json' AS path
  UNION ALL SELECT 'servers', NULL, '/controller/sim/v2/user/machines'
  UNION ALL SELECT 'tiers', app_id, app || '/tiers?output=json' FROM a
  UNION ALL SELECT 'nodes', app_id, app || '/nodes?output=json' FROM a
  UNION ALL SELECT 'backends', app_id, app || '/backends?output=json' FROM a
  UNION ALL SELECT 'business_transactions', app_id, app || '/business-transactions' FROM a
  UNION ALL SELECT 'health_rules', app_id,
    '/controller/alerting/rest/v1/applications/' || app_id || '/health-rules' FROM a
  UNION ALL SELECT 'snapshots', app_id, app || '/request-snapshots?time-range-type=BEFORE_NOW&duration-in-mins=60'
    || '&first-in-chain=true&need-exit-calls=false&need-props=false&maximum-results=1000000' FROM a
  UNION ALL SELECT 'violations', app_id, app
    || '/problems/healthrule-violations?time-range-type=BEFORE_NOW&duration-in-mins=60&output=XML' FROM a
  UNION ALL SELECT 'general_events', app_id, app || '/events?time-range-type=BEFORE_NOW&event-types='
    || 'AGENT_CONFIGURATION,AGENT_EVENT,AGENT_STATUS,APPLICATION_CONFIG_CHANGE,APPLICATION_DEPLOYMENT,'
    || 'APPLICATION_ERROR,BACKEND_DISCOVERED,CUSTOM,DEADLOCK,DIAGNOSTIC_SESSION,ERROR_DIAGNOSTIC_SESSION,'
    || 'MEMORY_LEAK_DIAGNOSTICS,POLICY_CLOSE_CRITICAL,POLICY_CLOSE_WARNING,POLICY_OPEN_CRITICAL,'
    || 'POLICY_OPEN_WARNING,SERVICE_ENDPOINT_DISCOVERED,SLOW_DIAGNOSTIC_SESSION'
    || '&severities=WARN,ERROR&duration-in-mins=60&output=XML' FROM a
  UNION ALL SELECT 'custom_events', app_id, app || '/events?time-range-type=BEFORE_NOW&event-types=CUSTOM'
    || '&severities=INFO,WARN,ERROR&duration-in-mins=60&output=XML' FROM a
)
SELECT entity, app_id, 'https://ctrl.example.internal' || path AS url FROM urls
