-- A ranking with its audit columns.
SELECT *, ranking_date AS inserted_on, ranking_date AS updated_on, 'daily_etl' AS writer
FROM (${ranked_channels})
