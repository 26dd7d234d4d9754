-- with: typed
SELECT batch_start, path, lag(new_type) OVER (PARTITION BY path ORDER BY batch_start) AS old_type, new_type
FROM (
    SELECT batch_start, path, if(count(DISTINCT kind) = 1, max(own_type), 'string') AS new_type
    FROM typed
    WHERE source = 'app_records' AND own_type IS NOT NULL
    GROUP BY ALL
)
QUALIFY old_type <> new_type
