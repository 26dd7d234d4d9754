-- with: parsed
, counted AS (
    SELECT
        floor(epoch_us(arrived_at) / 5000000)::bigint AS batch,
        coalesce(trim(text, e' \t\r\n'), '') = '' AS is_blank,
        len(objects) AS n_objects,
        len(list_filter(objects, lambda item: (item ->> '$.messageId') IS NOT NULL)) AS n_messages
    FROM parsed
    WHERE source = 'web_records'
)
SELECT
    to_timestamp(batch * 5) AS batch_start,
    count(*) AS records,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (n_objects IS NULL AND NOT is_blank) AS malformed,
    coalesce(sum(n_objects - n_messages), 0)::bigint AS keyless,
    coalesce(sum(n_messages), 0)::bigint AS loaded,
    coalesce(batch - lag(batch) OVER (ORDER BY batch) - 1, 0) AS idle_before
FROM counted
GROUP BY batch
