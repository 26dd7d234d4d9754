-- with: records
-- Each record with the smallest shard that covered its key when it arrived.
SELECT
    r.*,
    md5(partition_key) AS hash_key,
    (
        SELECT min(shard_id)
        FROM shard_ranges s
        WHERE s.stream_name = r.stream_name
            AND md5(r.partition_key) BETWEEN hash_from AND hash_to
            AND opened_at <= r.arrived_at
            AND (closed_at IS NULL OR r.arrived_at < closed_at)
    ) AS shard_id
FROM records r
