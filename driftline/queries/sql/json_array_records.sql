-- with: messages
SELECT
    seq_num, sub_seq_num, position, elements, messageid,
    message ->> '$.type' AS type,
    message ->> '$.context.device.model' AS context_device_model
FROM messages
WHERE source = 'app_records'
