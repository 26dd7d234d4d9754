-- with: flattened, midpoint
SELECT seq_num, sub_seq_num, messageid, cell['TYPE'].text AS type, cell['CONTEXT_PAGE_PATH'].text AS context_page_path
FROM flattened
WHERE source = 'web_records' AND 2 * epoch_us(arrived_at) >= (FROM midpoint)
