-- with: texts
SELECT NULL::varchar AS shard_id, partition_key, seq_num, sub_seq_num::varchar AS sub_seq_num, text AS json
FROM texts
WHERE source = 'web_records'
