-- with: texts
SELECT
    to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS batch_start,
    row_number() OVER (PARTITION BY batch_start ORDER BY length(seq_num), seq_num, sub_seq_num)::int AS place,
    seq_num, sub_seq_num, text
FROM texts
WHERE source = 'web_records'
QUALIFY place <= 10
