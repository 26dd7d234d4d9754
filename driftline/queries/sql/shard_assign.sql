-- with: sharded
SELECT stream_name, seq_num, sub_seq_num, partition_key, hash_key, shard_id
FROM sharded
