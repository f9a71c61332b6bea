SELECT l.response_id AS listing_response_id, l.position AS listing_position,
       s.response_id AS statistics_response_id, s.position AS statistics_position, channel_id,
       video_id, title, count_texts[1] AS view_text, duration_text
FROM (${listing_items}) l JOIN (${statistics_items}) s USING (run_date, channel_id, page, video_id)
WHERE has_statistics AND duration_text IS NOT NULL
  AND s.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 10 MINUTES
