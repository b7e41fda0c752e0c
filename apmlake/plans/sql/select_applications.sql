-- With no selection every application is kept.
SELECT id, "name", description, accountGuid FROM applications
