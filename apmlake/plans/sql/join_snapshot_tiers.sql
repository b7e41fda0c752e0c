-- Snapshots with their tier.
SELECT s.id, s.app_id, s.requestGUID, s.applicationId, s.applicationComponentId, s.applicationComponentNodeId,
       s.businessTransactionId, s.serverStartTime, s.localStartTime, s.localID, s.userExperience,
       s.timeTakenInMilliSecs, s.firstInChain, s.url, s.summary, s.exitCalls, s.collectorData,
       t.id AS tier_id, t.app_id AS app_id_tier, t.name AS tier_name, t."type", t.agentType, t.description, t.numberOfNodes
FROM snapshots s LEFT JOIN tiers t ON s.applicationComponentId = t.id
