-- At most 1,000,000 snapshots per application, newest first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY serverStartTime DESC NULLS LAST,
         requestGUID NULLS LAST, applicationComponentNodeId NULLS LAST, id NULLS LAST) AS rn
  FROM snapshots)
WHERE rn <= 1000000
