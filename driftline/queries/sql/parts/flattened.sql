-- with: messages, cells
-- Each message with its table row. Of the paths that share a column, the first one counts.
SELECT *
FROM messages JOIN (
    SELECT object_no, map_from_entries(list((column_name, content))) AS cell
    FROM (SELECT object_no, column_name, arg_min({text: text, number: number}, path) AS content FROM cells GROUP BY ALL)
    GROUP BY ALL
) USING (object_no)
