-- The acceptable rows of the enclosing statement's subscriber_batches, typed.
SELECT * REPLACE (try_cast(subscriber_count AS INTEGER) AS subscriber_count),
       try_cast(snapshot_day AS DATE) AS snapshot_date
FROM subscriber_batches b
WHERE regexp_full_match(snapshot_day, '\d{4}-\d\d-\d\d') AND snapshot_date IS NOT NULL
  AND (b.subscriber_count IS NULL
       OR regexp_full_match(b.subscriber_count, ' *[+-]?\d+ *')
          AND try_cast(b.subscriber_count AS INTEGER) IS NOT NULL)
