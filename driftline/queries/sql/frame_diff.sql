-- with: loaded, exported
SELECT *, if(left_copies > right_copies, 'left', 'right') AS side
FROM (
    SELECT * EXCLUDE (is_left), count(*) FILTER (is_left) AS left_copies, count(*) FILTER (NOT is_left) AS right_copies
    FROM (SELECT *, true AS is_left FROM loaded UNION ALL SELECT *, false FROM exported)
    GROUP BY ALL
)
WHERE left_copies <> right_copies
