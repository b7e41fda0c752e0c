-- Snapshots with their business transaction.
SELECT s.id, s.app_id, s.requestGUID, s.applicationId, s.applicationComponentId, s.applicationComponentNodeId,
       s.businessTransactionId, s.serverStartTime, s.localStartTime, s.localID, s.userExperience,
       s.timeTakenInMilliSecs, s.firstInChain, s.url, s.summary, s.exitCalls, s.collectorData,
       b.id AS bt_id, b.app_id AS app_id_bt, b.name AS bt_name, b.entryPointType, b.entryPointTypeString,
       b.tierId AS tierId_bt, b.tierName AS tierName_bt
FROM snapshots s LEFT JOIN business_transactions b ON s.businessTransactionId = b.id
