-- with: flattened
SELECT replace(source, '_records', '') AS run_id, messageid, count(*) AS copies, count(cell['USERID']) AS with_user
FROM flattened
WHERE source IN ('web_records', 'app_records')
GROUP BY ALL
