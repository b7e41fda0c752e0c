-- Native SDK: SAP ABAP by distinct hosts, C++ by distinct hosts / 3 rounded up.
WITH j AS (
  SELECT n.name AS node_name, n.agentType, n.appAgentVersion, s.hostId, s.type AS type_servers
  FROM nodes n
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
)
SELECT 'SAP ABAP Agent' AS agent_type,
       (SELECT count(DISTINCT hostId) FROM j WHERE agentType = 'NATIVE_SDK'
          AND coalesce(contains(appAgentVersion, 'with HTTP SDK'), false))::BIGINT AS licenses_required
UNION ALL
SELECT 'C++ Agent',
       ceil((SELECT count(DISTINCT hostId) FROM j WHERE agentType = 'NATIVE_SDK'
          AND NOT coalesce(contains(appAgentVersion, 'with HTTP SDK'), false)) / 3.0)::BIGINT
