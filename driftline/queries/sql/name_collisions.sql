-- with: cells
SELECT
    path, column_name, if(spellings = 1, 'case', 'flatten') AS cause,
    count(*) AS messages,
    count(*) FILTER (in_message > 1) AS clashes
FROM (
    SELECT
        path, column_name,
        count(*) OVER (PARTITION BY object_no, column_name) AS in_message,
        count(DISTINCT upper(path.replace('ß', 'SS'))) OVER (PARTITION BY column_name) AS spellings
    FROM cells
    WHERE source = 'partner_records'
    QUALIFY count(DISTINCT path) OVER (PARTITION BY column_name) > 1
)
GROUP BY ALL
