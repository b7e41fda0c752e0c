-- Distinct segments per business transaction and user experience.
WITH seg AS (SELECT DISTINCT businessTransactionId, userExperience, id, firstInChain, timeTakenInMilliSecs FROM snapshots)
SELECT businessTransactionId, userExperience, count(*) AS segments,
       count(*) FILTER (WHERE firstInChain) AS first_segments, avg(timeTakenInMilliSecs) AS avg_time_ms
FROM seg GROUP BY ALL
