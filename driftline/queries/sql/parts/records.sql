SELECT 'web_records' AS stream_name, * FROM web_records
UNION ALL BY NAME SELECT 'app_records' AS stream_name, * FROM app_records
UNION ALL BY NAME SELECT 'partner_records' AS stream_name, * FROM partner_records
