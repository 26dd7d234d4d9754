-- with: flattened
SELECT
    messageid, archive_date, file_id, line_no,
    cell['TYPE'].text AS type,
    cell['USERID'].text AS userid,
    cell['CONTEXT_PAGE_PATH'].text AS context_page_path
FROM flattened
WHERE source = 'archive_lines' AND messageid NOT IN (SELECT messageid FROM loaded_messages)
QUALIFY row_number() OVER (PARTITION BY messageid ORDER BY archive_date, file_id, line_no, position) = 1
