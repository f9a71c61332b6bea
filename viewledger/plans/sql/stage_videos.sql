SELECT * EXCLUDE (run_date), duration_seconds < 60 AS is_short, ${engagement_ratios}
FROM (${landed_videos})
WHERE run_date = DATE '2025-03-01'
