-- with: texts
SELECT
    source AS stream_name, seq_num, sub_seq_num,
    count(*) AS deliveries,
    octet_length(payload)::int AS n_bytes,
    length(text)::int AS n_chars,
    encode(text) = payload AS lossless
FROM texts
WHERE source <> 'archive_lines'
GROUP BY ALL
