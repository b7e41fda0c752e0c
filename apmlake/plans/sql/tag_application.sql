-- Tiers of listed applications, labelled with the application name.
SELECT t.id, t.app_id, a.name AS app_name, t.name, t.agentType
FROM tiers t JOIN applications a ON t.app_id = a.id
