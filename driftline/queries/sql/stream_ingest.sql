-- with: flattened
SELECT
    messageid,
    cell['TYPE'].text AS type,
    cell['EVENT'].text AS event,
    cell['USERID'].text AS userid,
    cell['CONTEXT_PAGE_PATH'].text AS context_page_path,
    cell['CONTEXT_PAGE_TITLE'].text AS context_page_title,
    cell['CONTEXT_CAMPAIGN_NAME'].text AS context_campaign_name,
    cell['PROPERTIES_REVENUE'].number AS properties_revenue,
    cardinality(cell)::int AS filled
FROM flattened
WHERE source = 'web_records'
