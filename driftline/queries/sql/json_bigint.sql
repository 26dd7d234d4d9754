-- with: messages
SELECT
    messageid,
    try_cast(regexp_extract(message -> '$.context.trace.id', '^-?\d{1,38}$') AS decimal(38, 0)) AS context_trace_id,
    context_trace_id NOT BETWEEN -9223372036854775808 AND 9223372036854775807 AS beyond_64_bits
FROM messages
WHERE source = 'app_records'
