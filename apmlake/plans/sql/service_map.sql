-- Tiers that requests reach from the tier they enter at.
WITH s AS (SELECT DISTINCT ON (id) * FROM snapshots),
e AS (
  SELECT requestGUID, id, applicationComponentId AS tier FROM s WHERE firstInChain
  QUALIFY row_number() OVER (PARTITION BY requestGUID ORDER BY serverStartTime, id) = 1)
SELECT e.tier AS entry_tier_id, s.applicationComponentId AS reached_tier_id, a.name AS entry_tier, b.name AS reached_tier,
       count(DISTINCT s.requestGUID) AS requests, count(*) AS calls,
       count(*) FILTER (s.userExperience = 'ERROR') AS failed_calls, avg(s.timeTakenInMilliSecs) AS mean_ms
FROM s JOIN e ON s.requestGUID = e.requestGUID AND s.id <> e.id
LEFT JOIN tiers a ON a.id = e.tier LEFT JOIN tiers b ON b.id = s.applicationComponentId
GROUP BY ALL
