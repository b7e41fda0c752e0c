-- Each series' last counting point in the look-back (greatest time, then greatest value).
-- Look-back [2026-03-14 23:00, 2026-03-15 00:00) UTC in epoch ms.
WITH pts AS (
  SELECT metric_app, metric_path, startTimeInMillis AS t, current
  FROM metric_points
  WHERE startTimeInMillis >= 1773529200000 AND startTimeInMillis < 1773532800000
    AND startTimeInMillis <> 0 AND metricName <> 'METRIC DATA NOT FOUND'
),
seen AS (
  SELECT metric_app, metric_path, t AS last_ms, current AS last_value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric_app, metric_path
                                 ORDER BY t DESC, current DESC NULLS LAST) AS rn FROM pts)
  WHERE rn = 1
)
SELECT metric_app, metric_path, epoch_ms(last_ms) AS last_time, last_value FROM seen
