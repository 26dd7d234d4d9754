-- with: flattened, midpoint
SELECT
    if(2 * epoch_us(arrived_at) < (FROM midpoint), 1, 2) AS start_no,
    messageid,
    cell['TYPE'].text AS type,
    cell['CONTEXT_PAGE_PATH'].text AS context_page_path,
    cell['CONTEXT_CONSENT_GROUPS_ADS_GRANTED'].text AS context_consent_groups_ads_granted
FROM flattened
WHERE source = 'web_records'
