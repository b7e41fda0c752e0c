-- Snapshots with their application.
SELECT s.id, s.app_id, s.requestGUID, s.applicationId, s.applicationComponentId, s.applicationComponentNodeId,
       s.businessTransactionId, s.serverStartTime, s.localStartTime, s.localID, s.userExperience,
       s.timeTakenInMilliSecs, s.firstInChain, s.url, s.summary, s.exitCalls, s.collectorData,
       a.id AS app_id_app, a.name AS app_name_app, a.description AS description_app, a.accountGuid
FROM snapshots s LEFT JOIN applications a ON s.applicationId = a.id
