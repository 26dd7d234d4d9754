-- with: sharded
, places AS (
    SELECT DISTINCT shard_id, length(seq_num) AS digits, seq_num, sub_seq_num
    FROM sharded
    WHERE stream_name = 'web_records'
), followed AS (
    SELECT
        saved.*, place,
        CASE
            WHEN place.seq_num IS NULL THEN NULL
            WHEN saved.seq_num IS NULL THEN true
            WHEN saved.seq_num = place.seq_num THEN coalesce(place.sub_seq_num > saved.sub_seq_num, false)
            ELSE (place.digits, place.seq_num) > (length(saved.seq_num), saved.seq_num)
        END AS is_pending
    FROM shard_positions saved
    LEFT JOIN places place USING (shard_id)
    WHERE saved.shard_id IN (SELECT shard_id FROM shard_ranges WHERE stream_name = 'web_records')
)
SELECT
    app_name, shard_id,
    count(*) FILTER (NOT is_pending) AS done,
    count(*) FILTER (is_pending) AS pending,
    coalesce((max(place) FILTER (is_pending)).seq_num, seq_num) AS new_seq_num,
    coalesce((max(place) FILTER (is_pending)).sub_seq_num, sub_seq_num) AS new_sub_seq_num
FROM followed
GROUP BY app_name, shard_id, seq_num, sub_seq_num
