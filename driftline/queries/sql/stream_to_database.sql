-- with: flattened
SELECT
    cell['TYPE'].text AS type,
    count(*) AS table_rows,
    count(DISTINCT messageid) AS message_ids,
    count(cell['CONTEXT_CAMPAIGN_NAME']) AS with_campaign,
    count(cell['PROPERTIES_REVENUE']) AS with_revenue
FROM flattened
WHERE source = 'web_records'
GROUP BY ALL
