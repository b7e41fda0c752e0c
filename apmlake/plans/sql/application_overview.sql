SELECT a.id AS app_id, a.name AS app_name,
  (SELECT count(DISTINCT t.id) FROM tiers t WHERE t.app_id = a.id) AS tiers,
  (SELECT count(DISTINCT n.id) FROM nodes n WHERE n.app_id = a.id) AS nodes,
  (SELECT count(DISTINCT s.id) FROM nodes n JOIN servers s
     ON s.name = regexp_replace(n.machineName, '-java-MA$', '') WHERE n.app_id = a.id) AS servers,
  (SELECT count(DISTINCT b.id) FROM business_transactions b WHERE b.app_id = a.id) AS business_transactions,
  (SELECT count(DISTINCT b.id) FROM backends b WHERE b.app_id = a.id) AS backends,
  (SELECT count(DISTINCT h.id) FROM health_rules h WHERE h.app_id = a.id AND h.enabled) AS enabled_rules,
  (SELECT count(DISTINCT s.id) FROM snapshots s WHERE s.app_id = a.id AND s.firstInChain) AS requests,
  (SELECT count(DISTINCT s.id) FROM snapshots s
     WHERE s.app_id = a.id AND s.firstInChain AND s.userExperience = 'ERROR') AS failed_requests,
  (SELECT count(DISTINCT v.id) FROM violations v WHERE v.app_id = a.id AND v.id NOT IN (
     SELECT w.id FROM violations w
     WHERE w.app_id = a.id AND w.id IS NOT NULL AND w.incidentStatus IS DISTINCT FROM 'OPEN')) AS open_violations,
  (SELECT count(DISTINCT e.id) FROM app_events e WHERE e.app_id = a.id) AS events
FROM applications a
