-- with: parsed
, streamed AS (
    SELECT source AS stream_name, seq_num, sub_seq_num, text AS raw, objects
    FROM parsed
    WHERE source IN ('web_records', 'app_records')
)
SELECT stream_name, seq_num, sub_seq_num, NULL::int AS position, 'malformed' AS reason, raw
FROM streamed
WHERE objects IS NULL AND trim(raw, e' \t\r\n') <> ''
UNION ALL
SELECT stream_name, seq_num, sub_seq_num, position, 'no_key', raw
FROM (SELECT *, unnest(range(len(objects)))::int AS position, unnest(objects) AS item FROM streamed)
WHERE (item ->> '$.messageId') IS NULL
