-- with: flattened
SELECT DISTINCT
    seq_num, sub_seq_num, position, messageid,
    cell['TYPE'].text AS type,
    cell['CONTEXT_PAGE_PATH'].text AS context_page_path
FROM flattened
WHERE source = 'web_records'
