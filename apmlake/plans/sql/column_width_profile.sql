-- Report widths of the node listing's columns.
WITH m AS (
  SELECT 'id' AS "column", max(length(coalesce(id::VARCHAR, ''))) AS longest FROM nodes
  UNION ALL SELECT 'app_id', max(length(coalesce(app_id::VARCHAR, ''))) FROM nodes
  UNION ALL SELECT 'name', max(length(coalesce("name", ''))) FROM nodes
  UNION ALL SELECT 'type', max(length(coalesce("type", ''))) FROM nodes
  UNION ALL SELECT 'tierId', max(length(coalesce(tierId::VARCHAR, ''))) FROM nodes
  UNION ALL SELECT 'tierName', max(length(coalesce(tierName, ''))) FROM nodes
  UNION ALL SELECT 'machineName', max(length(coalesce(machineName, ''))) FROM nodes
  UNION ALL SELECT 'agentType', max(length(coalesce(agentType, ''))) FROM nodes
  UNION ALL SELECT 'appAgentVersion', max(length(coalesce(appAgentVersion, ''))) FROM nodes
  UNION ALL SELECT 'appAgentPresent', max(length(coalesce(appAgentPresent::VARCHAR, ''))) FROM nodes
  UNION ALL SELECT 'machineAgentVersion', max(length(coalesce(machineAgentVersion, ''))) FROM nodes
  UNION ALL SELECT 'ipAddresses', max(length(coalesce(ipAddresses, ''))) FROM nodes
  UNION ALL SELECT 'nodeUniqueLocalId', max(length(coalesce(nodeUniqueLocalId, ''))) FROM nodes)
SELECT "column", coalesce(longest, 0)::BIGINT AS longest,
       (least(50, greatest(coalesce(longest, 0), length("column"))) + 2)::BIGINT AS width
FROM m
