-- Node.js: per host, distinct node names / 10 rounded up, summed over hosts.
WITH j AS (
  SELECT n.name AS node_name, n.agentType, n.appAgentVersion, s.hostId, s.type AS type_servers
  FROM nodes n
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
)
SELECT st.server_type,
       coalesce((SELECT sum(u) FROM (
           SELECT ceil(count(DISTINCT node_name) / 10.0) AS u FROM j
           WHERE j.agentType = 'NODEJS_APP_AGENT' AND j.type_servers = st.server_type
             AND j.hostId IS NOT NULL
           GROUP BY j.hostId)), 0)::BIGINT AS units
FROM (VALUES ('CONTAINER'), ('PHYSICAL')) st(server_type)
