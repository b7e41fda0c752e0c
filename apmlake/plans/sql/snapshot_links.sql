-- Viewer link of each snapshot, half an hour either side of its start.
SELECT id, requestGUID,
       'https://ctrl.example.internal/controller/#/location=APP_SNAPSHOT_VIEWER&requestGUID=' || requestGUID
       || '&application=' || applicationId::VARCHAR || '&businessTransaction=' || businessTransactionId::VARCHAR
       || '&rsdTime=Custom_Time_Range.BETWEEN_TIMES.' || (serverStartTime + 1800000)::VARCHAR || '.'
       || (serverStartTime - 1800000)::VARCHAR || '.60&tab=overview&dashboardMode=force' AS snapshot_link
FROM snapshots
