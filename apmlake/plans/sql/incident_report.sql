-- Violations at most 15 minutes apart as one incident, failed requests meanwhile, last change in the hour before.
WITH v AS (
  SELECT app_id, id, min(startTimeInMillis) AS t, bool_or(coalesce(severity = 'CRITICAL', false)) AS critical
  FROM violations GROUP BY app_id, id HAVING t > 0 AND t < 1773532800000),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY app_id ORDER BY t) <= 900000, false) AS goes_on FROM v),
numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY app_id ORDER BY t) AS incident FROM marked),
i AS (
  SELECT app_id, min(t) AS began_ms, max(t) AS last_ms, count(*) AS violations, count(*) FILTER (critical) AS critical
  FROM numbered GROUP BY app_id, incident),
c AS (
  SELECT app_id, id, type, eventTime AS t FROM app_events
  QUALIFY row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at) = 1
     AND type IN ('APPLICATION_DEPLOYMENT', 'APPLICATION_CONFIG_CHANGE')),
change AS (
  SELECT i.app_id, i.began_ms, c.id, c.type, c.t FROM i JOIN c ON c.app_id = i.app_id AND c.t BETWEEN i.began_ms - 3600000 AND i.began_ms
  QUALIFY row_number() OVER (PARTITION BY i.app_id, i.began_ms ORDER BY c.t DESC, c.id DESC) = 1)
SELECT i.app_id, i.began_ms, i.last_ms, i.violations, i.critical,
       (SELECT count(DISTINCT s.id) FROM snapshots s WHERE s.app_id = i.app_id AND s.firstInChain AND s.userExperience = 'ERROR'
          AND s.serverStartTime BETWEEN i.began_ms AND i.last_ms + 900000) AS failed_requests,
       change.id AS change_id, change.type AS change_type, change.t AS change_ms
FROM i LEFT JOIN change ON change.app_id = i.app_id AND change.began_ms = i.began_ms
