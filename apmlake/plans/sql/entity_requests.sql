-- Requests of a default extract: five listings per application plus the servers listing.
SELECT e.entity, a.id AS app_id,
       CASE WHEN e.entity = 'health_rules' THEN '/controller/alerting/rest/v1/applications/'
            ELSE '/controller/rest/applications/' END || a.id::VARCHAR || '/' || e.path AS route,
       NULL::BIGINT AS start_ms, NULL::BIGINT AS end_ms
FROM (SELECT DISTINCT id FROM applications) a,
     (VALUES ('business_transactions', 'business-transactions'), ('tiers', 'tiers'), ('nodes', 'nodes'),
             ('backends', 'backends'), ('health_rules', 'health-rules')) e(entity, path)
UNION ALL
SELECT 'servers', NULL, '/controller/sim/v2/user/machines', NULL, NULL
