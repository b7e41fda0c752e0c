-- Stretches of more than two minutes without a point, also those still going on.
WITH points AS (
  SELECT DISTINCT metric_app, metric_path, startTimeInMillis AS t FROM metric_points
  WHERE startTimeInMillis > 0 AND startTimeInMillis < epoch_ms(TIMESTAMP '2026-03-15') AND metricName <> 'METRIC DATA NOT FOUND'),
gaps AS (
  SELECT *, lead(t) OVER (PARTITION BY metric_app, metric_path ORDER BY t) AS following FROM points)
SELECT metric_app, metric_path, make_timestamp(t * 1000) AS silent_from, make_timestamp(following * 1000) AS silent_until,
       (coalesce(following, epoch_ms(TIMESTAMP '2026-03-15')) - t) // 60000 AS silent_minutes
FROM gaps WHERE coalesce(following, epoch_ms(TIMESTAMP '2026-03-15')) - t > 120000
