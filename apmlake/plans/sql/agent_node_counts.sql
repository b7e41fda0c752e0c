-- Joined node rows per typed agent on containers and on physical servers.
WITH j AS (
  SELECT n.name AS node_name, n.agentType, n.appAgentVersion, s.hostId, s.type AS type_servers
  FROM nodes n
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
)
SELECT a.agentType,
       (SELECT count(*) FROM j WHERE j.agentType = a.agentType AND j.type_servers = 'CONTAINER')::BIGINT AS container_nodes,
       (SELECT count(*) FROM j WHERE j.agentType = a.agentType AND j.type_servers = 'PHYSICAL')::BIGINT AS physical_nodes
FROM (VALUES ('APP_AGENT'), ('DOT_NET_APP_AGENT'), ('NODEJS_APP_AGENT'), ('PYTHON_APP_AGENT'),
             ('PHP_APP_AGENT'), ('GOLANG_SDK'), ('WMB_AGENT'), ('MACHINE_AGENT'),
             ('DOT_NET_MACHINE_AGENT'), ('NATIVE_WEB_SERVER')) a(agentType)
