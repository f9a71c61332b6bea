WITH video_batches AS (FROM staged_videos WHERE run_date = DATE '2025-03-01')
SELECT * FROM (${merged_videos})
