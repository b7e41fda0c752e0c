-- Records and columns per non-empty listing.
SELECT * FROM (
  SELECT 'Applications' AS data_type, (SELECT count(*) FROM applications) AS records, 4::BIGINT AS columns
  UNION ALL SELECT 'Tiers', (SELECT count(*) FROM tiers), 7
  UNION ALL SELECT 'Nodes', (SELECT count(*) FROM nodes), 13
  UNION ALL SELECT 'Servers', (SELECT count(*) FROM servers), 11
  UNION ALL SELECT 'Business Transactions', (SELECT count(*) FROM business_transactions), 9
  UNION ALL SELECT 'Backends', (SELECT count(*) FROM backends), 5
  UNION ALL SELECT 'Health Rules', (SELECT count(*) FROM health_rules), 5
  UNION ALL SELECT 'Snapshots', (SELECT count(*) FROM snapshots), 17
  UNION ALL SELECT 'Violations', (SELECT count(*) FROM violations), 13
  UNION ALL SELECT 'App Events', (SELECT count(*) FROM app_events), 10)
WHERE records > 0
