-- with: members
-- Each member with its own type, if it tells one. The numeric types widen in alphabetical order.
SELECT
    *,
    CASE
        WHEN kind = 'null' OR text = '' THEN NULL
        WHEN kind = 'object' THEN 'struct'
        WHEN kind <> 'number' THEN kind
        WHEN whole_number IS NULL THEN 'double'
        WHEN try_cast(whole_number AS bigint) IS NULL THEN 'decimal'
        ELSE 'bigint'
    END AS own_type
FROM members
