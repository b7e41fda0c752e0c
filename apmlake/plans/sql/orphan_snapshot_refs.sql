-- Snapshots per application whose tier, node or transaction is not listed.
SELECT app_id, count(*) AS total,
       count(*) FILTER (WHERE applicationComponentId IS NULL
                        OR applicationComponentId NOT IN (SELECT id FROM tiers WHERE id IS NOT NULL)) AS missing_tier,
       count(*) FILTER (WHERE applicationComponentNodeId IS NULL
                        OR applicationComponentNodeId NOT IN (SELECT id FROM nodes WHERE id IS NOT NULL)) AS missing_node,
       count(*) FILTER (WHERE businessTransactionId IS NULL
                        OR businessTransactionId NOT IN (SELECT id FROM business_transactions WHERE id IS NOT NULL)) AS missing_bt
FROM snapshots GROUP BY app_id
