-- with: members
SELECT
    path,
    count(*) FILTER (kind = 'object') AS n_object,
    count(*) FILTER (kind = 'array') AS n_array,
    count(*) FILTER (kind = 'string') AS n_string,
    count(*) FILTER (kind = 'number') AS n_number,
    count(*) FILTER (kind = 'boolean') AS n_boolean,
    count(DISTINCT source)::int AS streams,
    n_object > 0 AS blocks_flatten
FROM members
WHERE source <> 'archive_lines' AND kind <> 'null'
GROUP BY path
HAVING count(DISTINCT kind) > 1
