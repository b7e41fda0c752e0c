-- Disk properties of each server as one JSON object with sorted keys.
SELECT id,
       nullif('{' || array_to_string(list_transform(
           list_sort(list_filter(map_keys(properties), lambda k: starts_with(k, 'Disk|'))),
           lambda k: to_json(k) || ':' || to_json(properties[k])), ',') || '}', '{}') AS Disk
FROM servers
