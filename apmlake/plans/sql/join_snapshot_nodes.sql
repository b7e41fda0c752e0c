-- Snapshots with their node.
SELECT s.id, s.app_id, s.requestGUID, s.applicationId, s.applicationComponentId, s.applicationComponentNodeId,
       s.businessTransactionId, s.serverStartTime, s.localStartTime, s.localID, s.userExperience,
       s.timeTakenInMilliSecs, s.firstInChain, s.url, s.summary, s.exitCalls, s.collectorData,
       n.id AS node_id, n.app_id AS app_id_node, n.name AS node_name, n."type" AS type_node, n.tierId, n.tierName,
       n.machineName, n.agentType AS agentType_node, n.appAgentVersion
FROM snapshots s LEFT JOIN nodes n ON s.applicationComponentNodeId = n.id
