-- Custom events report: CUSTOM type, INFO/WARN/ERROR, look-back, entities as text.
WITH sel AS (
  SELECT * FROM app_events
  WHERE eventTime >= 1773529200000 AND eventTime < 1773532800000
    AND severity IN ('INFO', 'WARN', 'ERROR') AND "type" = 'CUSTOM'),
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, id ORDER BY fetched_at) AS rn FROM sel)
  WHERE rn = 1)
SELECT app_id, id AS event_id, epoch_ms(eventTime) AS eventTime, "type", severity, summary,
       coalesce(array_to_string(list_transform(list_filter(affectedEntities, lambda x: x IS NOT NULL), lambda x: coalesce(nullif(x.entityType, ''), nullif(x."type", ''), '?') || ':' || coalesce(nullif(x."name", ''), nullif(x.entityName, ''), '?')
         || coalesce(' (' || (CASE WHEN x.entityId IS NULL OR x.entityId = 0 THEN x.id ELSE x.entityId END)::VARCHAR || ')', '')), ', '), '') AS affectedEntities,
       CASE WHEN triggeredEntity IS NULL THEN '' ELSE coalesce(nullif(triggeredEntity.entityType, ''), nullif(triggeredEntity."type", ''), '?') || ':' || coalesce(nullif(triggeredEntity."name", ''), nullif(triggeredEntity.entityName, ''), '?')
         || coalesce(' (' || (CASE WHEN triggeredEntity.entityId IS NULL OR triggeredEntity.entityId = 0 THEN triggeredEntity.id ELSE triggeredEntity.entityId END)::VARCHAR || ')', '') END AS triggeredEntity
FROM first_rows
