-- One row per (app_id, id): the copy with the earliest fetched_at.
WITH sel AS (SELECT app_id, id, eventTime, "type", severity, fetched_at FROM app_events),
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at) AS rn FROM sel)
  WHERE rn = 1)
SELECT app_id, id, eventTime, "type", severity, fetched_at FROM first_rows
