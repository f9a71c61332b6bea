WITH ${tables_after_run}
SELECT * FROM (${stored_ranking})
