-- Distinct hosts for the six per-host agent types, per server type.
WITH j AS (
  SELECT n.name AS node_name, n.agentType, n.appAgentVersion, s.hostId, s.type AS type_servers
  FROM nodes n
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
)
SELECT a.agentType, st.server_type,
       (SELECT count(DISTINCT hostId) FROM j
        WHERE j.agentType = a.agentType AND j.type_servers = st.server_type)::BIGINT AS units
FROM (VALUES ('DOT_NET_APP_AGENT'), ('PYTHON_APP_AGENT'), ('WMB_AGENT'), ('MACHINE_AGENT'),
             ('DOT_NET_MACHINE_AGENT'), ('NATIVE_WEB_SERVER')) a(agentType)
CROSS JOIN (VALUES ('CONTAINER'), ('PHYSICAL')) st(server_type)
