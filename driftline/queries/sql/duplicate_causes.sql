-- with: messages
, batches AS (
    SELECT messageid, count(*) AS n, count(DISTINCT (seq_num, sub_seq_num, position)) AS sendings
    FROM messages
    WHERE source = 'web_records'
    GROUP BY messageid, floor(epoch_us(arrived_at) / 5000000)
)
SELECT
    messageid,
    sum(n)::bigint AS copies,
    (sum(sendings) - 1)::bigint AS resent,
    sum(n - sendings)::bigint AS redelivered,
    count(*) AS batches,
    sum(n * n)::bigint AS rejoin_rows
FROM batches
GROUP BY messageid
HAVING sum(n) > 1
