-- with: messages
, counts AS (
    SELECT messageid, count(*) FILTER (in_archive) AS archived, count(*) FILTER (NOT in_archive) AS loaded
    FROM (
        SELECT messageid, true AS in_archive FROM messages WHERE source = 'archive_lines'
        UNION ALL SELECT messageid, false FROM loaded_messages
    )
    GROUP BY messageid
)
SELECT
    *,
    CASE
        WHEN loaded = 0 THEN 'missing'
        WHEN archived = 0 THEN 'unsourced'
        WHEN loaded < archived THEN 'short'
        ELSE 'inflated'
    END AS status
FROM counts
WHERE archived <> loaded
