-- RAM and swap sizes: sizeMb of JSON object values, other values unchanged.
SELECT id,
       coalesce(CASE WHEN json_valid(memory['Physical']) THEN json_extract_string(memory['Physical'], '$.sizeMb') END,
                memory['Physical']) AS ram_mb,
       coalesce(CASE WHEN json_valid(memory['Swap']) THEN json_extract_string(memory['Swap'], '$.sizeMb') END,
                memory['Swap']) AS swap_mb
FROM servers
