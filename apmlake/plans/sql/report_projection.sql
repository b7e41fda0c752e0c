-- Applications with columns in code-point order and null text as ''.
SELECT coalesce(accountGuid, '') AS accountGuid, coalesce(description, '') AS description, id,
       coalesce("name", '') AS "name"
FROM applications
