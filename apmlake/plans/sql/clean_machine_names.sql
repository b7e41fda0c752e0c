-- Each node's machine name without one trailing -java-MA.
SELECT id, machineName, regexp_replace(machineName, '-java-MA$', '') AS machineName_cleaned
FROM nodes
