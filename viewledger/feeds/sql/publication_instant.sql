-- An expression: the text in published_at as a timestamp, or null if it is no valid UTC instant.
CASE WHEN regexp_full_match(published_at,
                            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
     THEN try_cast(published_at AS TIMESTAMP) END
