-- Tiers and nodes appended by column name.
SELECT 'tiers' AS source, id, app_id, "name", "type", agentType, description, numberOfNodes,
       NULL::BIGINT AS tierId, NULL AS tierName, NULL AS machineName, NULL AS appAgentVersion,
       NULL::BOOLEAN AS appAgentPresent, NULL AS machineAgentVersion, NULL AS ipAddresses, NULL AS nodeUniqueLocalId
FROM tiers
UNION ALL
SELECT 'nodes', id, app_id, "name", "type", agentType, NULL, NULL, tierId, tierName, machineName, appAgentVersion,
       appAgentPresent, machineAgentVersion, ipAddresses, nodeUniqueLocalId
FROM nodes
