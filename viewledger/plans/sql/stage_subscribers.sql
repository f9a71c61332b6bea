SELECT * EXCLUDE (run_date) FROM (${landed_subscribers}) WHERE run_date = DATE '2025-03-01'
