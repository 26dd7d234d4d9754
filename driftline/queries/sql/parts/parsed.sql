-- with: texts
-- Each text with its objects; null if it is neither an object nor an array of only objects.
SELECT
    * EXCLUDE (items),
    if(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, items, NULL) AS objects
FROM (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'ARRAY', text -> '$[*]', [text::json]) END AS items
    FROM texts
)
