-- with: walked
SELECT
    object_no, source, arrived_at, batch_start, archive_date, messageid, names, value,
    array_to_string(list_transform(names, lambda name: '/' || name.replace('~', '~0').replace('/', '~1')), '') AS path,
    array_to_string(names, '_').replace('.', '_') AS flat_name,
    -- upper() maps letter to letter, but Unicode turns ß into two.
    upper(flat_name.replace('ß', 'SS')) AS column_name,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        ELSE 'number'
    END AS kind,
    value ->> '$' AS text,
    try_cast(regexp_extract(text, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS double) AS number,
    try_cast(regexp_extract(value, '^-?\d{1,38}$') AS hugeint) AS whole_number
FROM walked JOIN unpacked USING (object_no)
WHERE len(names) > 0
