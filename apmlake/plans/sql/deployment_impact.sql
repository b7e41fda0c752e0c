-- Requests in the hour before and after each deployment.
WITH d AS (
  SELECT app_id, id, eventTime AS t FROM app_events
  QUALIFY row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at) = 1 AND type = 'APPLICATION_DEPLOYMENT'),
r AS (
  SELECT DISTINCT ON (id) id, app_id, serverStartTime AS t, timeTakenInMilliSecs AS ms, coalesce(userExperience = 'ERROR', false) AS failed
  FROM snapshots WHERE firstInChain),
near AS (
  SELECT d.app_id, d.id, d.t, r.id AS request, r.ms, r.failed, r.t < d.t AS before
  FROM d LEFT JOIN r ON r.app_id = d.app_id AND r.t >= d.t - 3600000 AND r.t < d.t + 3600000)
SELECT app_id, id AS event_id, t AS deployed_ms,
       count(request) FILTER (before) AS requests_before, count(request) FILTER (NOT before) AS requests_after,
       count(request) FILTER (before AND failed) AS failed_before, count(request) FILTER (NOT before AND failed) AS failed_after,
       avg(ms) FILTER (before) AS mean_ms_before, avg(ms) FILTER (NOT before) AS mean_ms_after
FROM near GROUP BY ALL
