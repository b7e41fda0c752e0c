-- Failed fetches with a reason label.
SELECT request_id, entity, app_id, route, http_status,
       CASE WHEN http_status = 400 THEN 'bad_request' WHEN http_status = 401 THEN 'unauthorized'
            WHEN http_status = 403 THEN 'forbidden' WHEN http_status = 404 THEN 'not_found'
            WHEN http_status = 500 THEN 'server_error' WHEN http_status IS NOT NULL THEN 'http_error'
            WHEN error_kind = 'connection' THEN 'connection_error' WHEN error_kind = 'timeout' THEN 'request_error'
            ELSE 'unexpected_error' END AS reason
FROM payloads WHERE http_status IS NULL OR http_status <> 200
