WITH video_batches AS (FROM staged_videos)
SELECT * FROM (${merged_videos})
