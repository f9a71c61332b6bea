-- Two select items: likes and comments per view. DuckDB divides by zero as floating point does.
nullif(like_count / view_count, 'NaN'::DOUBLE) AS likes_per_view,
nullif(comment_count / view_count, 'NaN'::DOUBLE) AS comments_per_view
