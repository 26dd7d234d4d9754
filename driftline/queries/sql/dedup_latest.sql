-- with: messages
SELECT
    messageid, seq_num, sub_seq_num,
    message ->> '$.sentAt' AS sentat,
    message ->> '$.context.page.path' AS context_page_path,
    count(*) OVER (PARTITION BY messageid) AS copies
FROM messages
WHERE source = 'web_records'
QUALIFY row_number() OVER (
    PARTITION BY messageid ORDER BY length(seq_num) DESC, seq_num DESC, sub_seq_num DESC, position DESC
) = 1
