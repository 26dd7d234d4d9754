-- with: members
SELECT
    source AS stream_name,
    names[1] AS attribute,
    count(DISTINCT object_no) AS messages,
    count(DISTINCT path) AS leaf_paths,
    max(len(names))::int AS max_depth,
    count(*) AS leaves,
    leaves / (messages * leaf_paths) AS density
FROM members
WHERE source <> 'archive_lines' AND messageid IS NOT NULL AND names[1] <> '_metadata' AND kind NOT IN ('null', 'object')
GROUP BY source, attribute
