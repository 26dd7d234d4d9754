-- with: members
SELECT
    source AS stream_name, messageid, path, flat_name AS column_name, kind,
    if(kind IN ('string', 'boolean'), text, NULL) AS text_value,
    if(kind = 'number', number, NULL) AS number_value,
    if(kind = 'array', json_array_length(value), NULL)::int AS array_length
FROM members
WHERE source IN ('app_records', 'partner_records')
    AND messageid IS NOT NULL
    AND names[1] <> '_metadata'
    AND kind NOT IN ('null', 'object')
