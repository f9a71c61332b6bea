WITH earlier AS (
    WITH video_batches AS (FROM staged_videos WHERE run_date <> DATE '2025-03-11')
    FROM (${merged_videos})
), later AS (
    ${replay_video_batches}
), differing AS (
    (FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)
)
SELECT *, CASE WHEN video_id NOT IN (SELECT video_id FROM earlier) THEN 'inserted'
               WHEN video_id IN (SELECT video_id FROM differing) THEN 'revised'
               ELSE 'unchanged' END AS effect
FROM later
