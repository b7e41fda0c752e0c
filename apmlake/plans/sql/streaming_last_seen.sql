-- Each series' last valid point over the whole table (no look-back).
SELECT metric_app, metric_path, epoch_ms(startTimeInMillis) AS last_time, current AS last_value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_app, metric_path
                               ORDER BY startTimeInMillis DESC, current DESC NULLS LAST) AS rn
  FROM metric_points
  WHERE startTimeInMillis IS NOT NULL AND startTimeInMillis <> 0
    AND metricName <> 'METRIC DATA NOT FOUND')
WHERE rn = 1
