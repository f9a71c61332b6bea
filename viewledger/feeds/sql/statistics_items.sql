-- The fields of every usable statistics item, as text and as numbers.
WITH texts AS (
    SELECT * EXCLUDE (item), item ->> '$.id' AS video_id,
           (item ->> '$.statistics') IS NOT NULL AS has_statistics,
           item ->> '$.contentDetails.duration' AS duration_text,
           [CASE WHEN json_exists(item, '$.statistics.' || name)
                 THEN json_extract_string(item, '$.statistics.' || name) ELSE '0' END
            FOR name IN ['viewCount', 'likeCount', 'commentCount']] AS count_texts
    FROM (${usable_items})
    WHERE feed = 'statistics'
)
SELECT *,
       [CASE WHEN regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trunc(try_cast(trim(number) AS DECIMAL(38, 18))) AS BIGINT) END
        FOR number IN count_texts] AS counts,
       CASE WHEN regexp_full_match(duration_text,
                                   'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?')
                 AND NOT regexp_matches(duration_text, '[PT]$')
            THEN ('0' || regexp_extract(duration_text, '(\d+)W', 1))::BIGINT * 604800
                 + ('0' || regexp_extract(duration_text, '(\d+)D', 1))::BIGINT * 86400
                 + ('0' || regexp_extract(duration_text, '(\d+)H', 1))::BIGINT * 3600
                 + ('0' || regexp_extract(duration_text, '(\d+)M', 1))::BIGINT * 60
                 + ('0' || regexp_extract(duration_text, '(\d+)(\.\d+)?S', 1))::BIGINT
       END AS duration_seconds
FROM texts
