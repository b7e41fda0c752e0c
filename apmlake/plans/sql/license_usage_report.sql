-- The twelve-row license report.
WITH j AS (
  SELECT n.name AS node_name, n.agentType, n.appAgentVersion, s.hostId, s.type AS type_servers
  FROM nodes n
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name
),
rules(ord, agentType, agent_type, unit, divisor) AS (VALUES
  (1, 'APP_AGENT', 'Java Agent', 'node', 1), (2, 'DOT_NET_APP_AGENT', '.NET Agent', 'host', 1),
  (3, 'NODEJS_APP_AGENT', 'NodeJS Agent', 'per_host', 10), (4, 'PYTHON_APP_AGENT', 'Python Agent', 'host', 1),
  (5, 'PHP_APP_AGENT', 'PHP Agent', 'node', 1), (6, 'GOLANG_SDK', 'Go Agent', 'node', 3),
  (7, 'WMB_AGENT', 'IIB Agent', 'host', 1), (8, 'MACHINE_AGENT', 'Machine Agent', 'host', 1),
  (9, 'DOT_NET_MACHINE_AGENT', '.NET Machine Agent', 'host', 1), (10, 'NATIVE_WEB_SERVER', 'Apache Agent', 'host', 1)),
units AS (
  SELECT r.ord, r.agent_type, st.server_type,
         (SELECT count(*) FROM j WHERE j.agentType = r.agentType AND j.type_servers = st.server_type) AS nodes,
         CASE r.unit
           WHEN 'host' THEN (SELECT count(DISTINCT hostId) FROM j WHERE j.agentType = r.agentType AND j.type_servers = st.server_type)
           WHEN 'node' THEN ceil((SELECT count(DISTINCT node_name) FROM j WHERE j.agentType = r.agentType AND j.type_servers = st.server_type) / r.divisor)
           ELSE coalesce((SELECT sum(u) FROM (SELECT ceil(count(DISTINCT node_name) / 10.0) AS u FROM j
                 WHERE j.agentType = r.agentType AND j.type_servers = st.server_type AND j.hostId IS NOT NULL
                 GROUP BY j.hostId)), 0)
         END AS units
  FROM rules r CROSS JOIN (VALUES ('CONTAINER'), ('PHYSICAL')) st(server_type))
SELECT ord::INTEGER AS ord, agent_type,
       sum(nodes) FILTER (WHERE server_type = 'CONTAINER')::BIGINT AS container_nodes,
       sum(nodes) FILTER (WHERE server_type = 'PHYSICAL')::BIGINT AS physical_nodes,
       sum(units) FILTER (WHERE server_type = 'PHYSICAL')::BIGINT AS physical_licenses_mixed,
       ceil(sum(units) FILTER (WHERE server_type = 'CONTAINER') / 5.0)::BIGINT AS microservices_licenses_mixed,
       sum(units) FILTER (WHERE server_type = 'PHYSICAL')::BIGINT AS standard_licenses,
       NULL::BIGINT AS licenses_required
FROM units GROUP BY ord, agent_type
UNION ALL
SELECT 11, 'SAP ABAP Agent', NULL, NULL, NULL, NULL, NULL,
       (SELECT count(DISTINCT hostId) FROM j WHERE agentType = 'NATIVE_SDK'
          AND coalesce(contains(appAgentVersion, 'with HTTP SDK'), false))::BIGINT
UNION ALL
SELECT 12, 'C++ Agent', NULL, NULL, NULL, NULL, NULL,
       ceil((SELECT count(DISTINCT hostId) FROM j WHERE agentType = 'NATIVE_SDK'
          AND NOT coalesce(contains(appAgentVersion, 'with HTTP SDK'), false)) / 3.0)::BIGINT
