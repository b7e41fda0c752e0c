-- Series silent for more than five minutes, up to 2026-03-15 00:00 UTC.
WITH t AS (
  SELECT DISTINCT metric_app, metric_path, startTimeInMillis AS t FROM metric_points
  WHERE startTimeInMillis > 0 AND startTimeInMillis < 1773532800000 AND metricName <> 'METRIC DATA NOT FOUND'),
n AS (SELECT *, lead(t) OVER (PARTITION BY metric_app, metric_path ORDER BY t) AS following FROM t)
SELECT metric_app, metric_path, epoch_ms(t) AS silent_since, epoch_ms(t + 300000) AS raised_at, epoch_ms(following) AS cleared_at
FROM n WHERE coalesce(following, 1773532800000) - t > 300000
