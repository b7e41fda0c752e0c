-- The license report of each UTC day, from the nodes that reported on it.
WITH pts AS (
  SELECT DISTINCT metric_app, metric_path, epoch_ms(startTimeInMillis)::DATE AS day FROM metric_points
  WHERE startTimeInMillis <> 0 AND startTimeInMillis < 1773532800000 AND metricName <> 'METRIC DATA NOT FOUND'),
j AS (
  SELECT p.day, n.name AS node_name, n.agentType, coalesce(contains(n.appAgentVersion, 'with HTTP SDK'), false) AS http, s.hostId, s.type AS type_servers
  FROM nodes n JOIN applications a ON a.id = n.app_id
  JOIN pts p ON p.metric_app = a.name AND p.metric_path = 'Application Infrastructure Performance|' || n.tierName || '|Individual Nodes|' || n.name
    || '|Agent|' || CASE WHEN n.agentType IS NOT DISTINCT FROM 'MACHINE_AGENT' THEN 'Machine' ELSE 'App' END || '|Availability'
  LEFT JOIN servers s ON regexp_replace(n.machineName, '-java-MA$', '') = s.name),
rules(agentType, agent_type, unit, divisor) AS (VALUES
  ('APP_AGENT', 'Java Agent', 'node', 1), ('DOT_NET_APP_AGENT', '.NET Agent', 'host', 1),
  ('NODEJS_APP_AGENT', 'NodeJS Agent', 'per_host', 10), ('PYTHON_APP_AGENT', 'Python Agent', 'host', 1),
  ('PHP_APP_AGENT', 'PHP Agent', 'node', 1), ('GOLANG_SDK', 'Go Agent', 'node', 3),
  ('WMB_AGENT', 'IIB Agent', 'host', 1), ('MACHINE_AGENT', 'Machine Agent', 'host', 1),
  ('DOT_NET_MACHINE_AGENT', '.NET Machine Agent', 'host', 1), ('NATIVE_WEB_SERVER', 'Apache Agent', 'host', 1)),
per_host AS (
  SELECT day, agentType, type_servers, sum(ceil(names / 10.0)) AS units FROM (
    SELECT day, agentType, type_servers, hostId, count(DISTINCT node_name) AS names FROM j WHERE hostId IS NOT NULL GROUP BY ALL) GROUP BY ALL),
counted AS (
  SELECT day, agentType, type_servers, count(*) AS nodes, count(DISTINCT hostId) AS hosts, count(DISTINCT node_name) AS names FROM j GROUP BY ALL),
units AS (
  SELECT c.day, r.agent_type, c.type_servers, c.nodes,
         CASE r.unit WHEN 'host' THEN c.hosts WHEN 'node' THEN ceil(c.names / r.divisor) ELSE coalesce(h.units, 0) END AS units
  FROM counted c JOIN rules r USING (agentType)
  LEFT JOIN per_host h ON h.day = c.day AND h.agentType = c.agentType AND h.type_servers = c.type_servers),
days AS (SELECT DISTINCT day FROM j)
SELECT d.day, r.agent_type,
       coalesce(sum(u.nodes) FILTER (u.type_servers = 'CONTAINER'), 0)::BIGINT AS container_nodes,
       coalesce(sum(u.nodes) FILTER (u.type_servers = 'PHYSICAL'), 0)::BIGINT AS physical_nodes,
       coalesce(sum(u.units) FILTER (u.type_servers = 'PHYSICAL'), 0)::BIGINT AS physical_licenses_mixed,
       coalesce(ceil(sum(u.units) FILTER (u.type_servers = 'CONTAINER') / 5.0), 0)::BIGINT AS microservices_licenses_mixed,
       coalesce(sum(u.units) FILTER (u.type_servers = 'PHYSICAL'), 0)::BIGINT AS standard_licenses,
       NULL::BIGINT AS licenses_required
FROM days d CROSS JOIN rules r LEFT JOIN units u ON u.day = d.day AND u.agent_type = r.agent_type
GROUP BY d.day, r.agent_type
UNION ALL
SELECT d.day, k.label, NULL, NULL, NULL, NULL, NULL, ceil(count(DISTINCT j.hostId) / k.divisor)::BIGINT
FROM days d CROSS JOIN (VALUES ('SAP ABAP Agent', true, 1.0), ('C++ Agent', false, 3.0)) k(label, http, divisor)
LEFT JOIN j ON j.day = d.day AND j.agentType = 'NATIVE_SDK' AND j.http = k.http
GROUP BY d.day, k.label, k.divisor
