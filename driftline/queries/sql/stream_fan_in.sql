-- with: flattened
SELECT
    source AS stream_name,
    messageid,
    cell['TYPE'].text AS type,
    cell['USERID'].text AS userid,
    cell['CONTEXT_LOCALE'].text AS context_locale,
    cell['CONTEXT_PAGE_PATH'].text AS context_page_path,
    cell['CONTEXT_DEVICE_MODEL'].text AS context_device_model,
    cell['CONTEXT_APP_BUILD'].text AS context_app_build
FROM flattened
WHERE source IN ('web_records', 'app_records')
