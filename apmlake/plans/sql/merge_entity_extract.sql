-- After merging the node listing twice: one row per (app_id, id).
SELECT DISTINCT app_id, id, "name", tierId, machineName, agentType FROM nodes
