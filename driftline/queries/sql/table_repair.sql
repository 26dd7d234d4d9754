SELECT messageid, sentat, context_page_path, loaded_at, removed
FROM (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at, count(*) - 1 AS removed
    FROM loaded_messages
    GROUP BY ALL
)
