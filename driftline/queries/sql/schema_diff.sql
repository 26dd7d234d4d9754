-- with: members
, applications AS (
    SELECT *, [trim(name) FOR name IN string_split(coalesce(cols, ''), ',') IF trim(name) <> ''] AS listed
    FROM job_settings
    WHERE stream_name IN ('web_records', 'app_records', 'partner_records')
), in_stream AS (
    SELECT app_name, column_name, count(DISTINCT object_no) AS holders
    FROM applications JOIN members ON source = stream_name
    WHERE messageid IS NOT NULL
        AND names[1] <> '_metadata'
        AND kind <> 'null'
        AND if(list_contains(listed, names[1]), kind <> 'object', len(names) = 1)
    GROUP BY ALL
), in_table AS (
    SELECT app_name, upper(spelling) AS column_name, first(spelling ORDER BY ordinal, spelling) AS table_spelling
    FROM applications JOIN (SELECT * RENAME (column_name AS spelling) FROM target_columns) USING (table_name)
    GROUP BY ALL
)
SELECT
    app_name, column_name,
    CASE WHEN table_spelling IS NULL THEN 'new' WHEN holders IS NULL THEN 'unfed' ELSE 'matched' END AS status,
    table_spelling,
    coalesce(holders, 0) AS messages
FROM in_stream FULL JOIN in_table USING (app_name, column_name)
