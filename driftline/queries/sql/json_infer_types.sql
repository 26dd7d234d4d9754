-- with: typed
, paths AS (
    SELECT
        path,
        if(count(DISTINCT kind) FILTER (own_type IS NOT NULL) = 1, max(own_type), 'string') AS data_type,
        count(*) FILTER (kind <> 'null') AS filled
    FROM typed
    WHERE source = 'app_records'
    GROUP BY path
), plain AS (
    SELECT path || '/' AS leaf FROM paths WHERE data_type <> 'struct'
), listed AS (
    FROM plain below ANTI JOIN plain above ON below.leaf <> above.leaf AND starts_with(below.leaf, above.leaf)
)
SELECT path, data_type, filled FROM paths SEMI JOIN listed ON starts_with(leaf, path || '/')
