-- with: flattened
, latest AS (
    FROM flattened
    WHERE source = 'web_records'
    QUALIFY row_number() OVER (
        PARTITION BY messageid ORDER BY (length(seq_num), seq_num, sub_seq_num, position) DESC
    ) = 1
)
SELECT
    messageid,
    if(messageid IN (SELECT messageid FROM loaded_messages), 'updated', 'inserted') AS action,
    cell['USERID'].text AS userid,
    cell['CONTEXT_PAGE_PATH'].text AS context_page_path,
    cell['CONTEXT_CAMPAIGN_NAME'].text AS context_campaign_name,
    cell['PROPERTIES_REVENUE'].number AS properties_revenue
FROM latest
UNION ALL
SELECT
    messageid, 'kept', userid, context_page_path, NULL,
    try_cast(regexp_extract(try(properties_revenue ->> '$'), '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS double)
FROM loaded_messages ANTI JOIN latest USING (messageid)
