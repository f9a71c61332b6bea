SELECT *, count(*) OVER (PARTITION BY video_id) AS copies
FROM video_stats
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id
    ORDER BY updated_on DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
             comment_count DESC NULLS LAST, channel_id DESC, channel_name DESC NULLS LAST,
             title DESC NULLS LAST, published_at DESC NULLS LAST, video_type DESC NULLS LAST,
             duration_seconds DESC NULLS LAST, inserted_on DESC, writer DESC
)
