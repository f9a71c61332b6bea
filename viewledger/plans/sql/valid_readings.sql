-- The staged videos with a valid publication time, as a timestamp.
SELECT * FROM (SELECT * REPLACE ((${publication_instant}) AS published_at) FROM staged_videos)
WHERE published_at IS NOT NULL
