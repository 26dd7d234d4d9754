-- with: unpacked
-- Each object and all members below it, with the names that lead there. Arrays are not entered.
SELECT object_no, []::varchar[] AS names, message AS value FROM unpacked
UNION ALL
SELECT object_no, list_append(names, name), member
FROM (
    SELECT object_no, names, unnest(json_keys(value)) AS name, unnest(value -> '$.*') AS member
    FROM walked
    WHERE json_type(value) = 'OBJECT'
)
