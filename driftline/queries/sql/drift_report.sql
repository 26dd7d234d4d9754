-- with: cells
, present AS (
    SELECT
        batch_start, column_name,
        count(DISTINCT object_no) AS holders,
        string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM cells
    WHERE source = 'web_records'
    GROUP BY ALL
)
SELECT
    batch_start, column_name,
    CASE WHEN holders IS NULL THEN 'absent' WHEN batch_start = first_batch THEN 'new' ELSE 'present' END AS status,
    coalesce(holders, 0) AS filled,
    filled / messages AS share,
    kinds
FROM (SELECT batch_start, holders AS messages FROM present WHERE column_name = 'MESSAGEID')
    JOIN (SELECT column_name, min(batch_start) AS first_batch FROM present GROUP BY ALL) ON first_batch <= batch_start
    LEFT JOIN present USING (batch_start, column_name)
