-- Snapshot start times as 12-hour UTC text.
SELECT id, strftime(epoch_ms(serverStartTime), '%m/%d/%Y %I:%M:%S %p') AS start_time,
       strftime(epoch_ms(localStartTime), '%m/%d/%Y %I:%M:%S %p') AS local_start_time
FROM snapshots
