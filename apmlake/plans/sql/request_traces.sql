-- One row per request: entry segment, tiers passed in order, failures.
WITH segments AS (
  SELECT DISTINCT ON (s.requestGUID, s.id) s.requestGUID, s.id, s.serverStartTime AS t, s.firstInChain AS entry, s.app_id AS app,
         s.businessTransactionId AS bt, s.url, s.timeTakenInMilliSecs AS ms, coalesce(s.userExperience = 'ERROR', false) AS failed, coalesce(x.name, '?') AS tier
  FROM snapshots s LEFT JOIN tiers x ON s.applicationComponentId = x.id)
SELECT requestGUID, (list(app ORDER BY t, id) FILTER (entry))[1] AS app_id, (list(bt ORDER BY t, id) FILTER (entry))[1] AS businessTransactionId,
       (list(url ORDER BY t, id) FILTER (entry))[1] AS url, min(t) AS start_ms, (list(ms ORDER BY t, id) FILTER (entry))[1] AS total_ms,
       count(*) AS segments, list(tier ORDER BY t, id) AS tier_path, count(*) FILTER (failed) AS failed_segments,
       (list(tier ORDER BY t, id) FILTER (failed))[1] AS first_failed_tier
FROM segments GROUP BY requestGUID
