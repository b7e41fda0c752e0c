-- Every node with the servers whose name equals its cleaned machine name.
SELECT n.id AS node_id, n.name AS node_name, n.app_id, n.agentType, n.appAgentVersion,
       regexp_replace(n.machineName, '-java-MA$', '') AS machineName_cleaned,
       s.id AS server_id, s.name, s.hostId, s.type AS type_servers
FROM nodes n
LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
