-- with: sharded
SELECT
    stream_name, shard_id,
    sum(n)::bigint AS records, sum(size)::bigint AS bytes,
    max(n) AS peak_records, max(size)::bigint AS peak_bytes
FROM (
    SELECT stream_name, shard_id, count(*) AS n, sum(coalesce(octet_length(payload), 0)) AS size
    FROM sharded
    GROUP BY stream_name, shard_id, floor(epoch_us(arrived_at) / 5000000)
)
GROUP BY ALL
