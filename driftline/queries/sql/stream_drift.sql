-- with: cells
SELECT
    coalesce(spelling, column_name) AS column_name,
    if(spelling IS NULL, 'variant', 'string') AS data_type,
    count(DISTINCT object_no) AS filled
FROM (FROM cells WHERE source = 'web_records')
    FULL JOIN (VALUES ('MESSAGEID'), ('type'), ('RETIRED')) starting(spelling) ON upper(spelling) = column_name
GROUP BY ALL
