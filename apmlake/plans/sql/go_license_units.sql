-- Go: distinct node names / 3 rounded up, per server type.
WITH j AS (
  SELECT n.name AS node_name, n.agentType, n.appAgentVersion, s.hostId, s.type AS type_servers
  FROM nodes n
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
)
SELECT st.server_type,
       ceil((SELECT count(DISTINCT node_name) FROM j
             WHERE j.agentType = 'GOLANG_SDK' AND j.type_servers = st.server_type) / 3.0)::BIGINT AS units
FROM (VALUES ('CONTAINER'), ('PHYSICAL')) st(server_type)
