-- The CSV records of the export. A field is bare, or stands in double quotes with \" for a quote.
SELECT
    field[1] AS messageid, field[2] AS type, field[3] AS event, field[4] AS userid,
    field[5] AS context_page_path, field[6] AS context_page_title, field[7] AS context_screen_width
FROM (
    SELECT list_transform(
        regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"|[^,]*)', 1),
        lambda text: nullif(if(text LIKE '"%"', replace(text[2:-2], '\"', '"'), text), '')
    ) AS field
    FROM export_lines
    WHERE line_no <> 1 AND trim(line, e' \t\r\n') <> ''
)
