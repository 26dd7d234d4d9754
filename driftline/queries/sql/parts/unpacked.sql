-- with: parsed
-- Every object of every record and archived line, under a number of its own.
SELECT
    *,
    row_number() OVER () AS object_no,
    message ->> '$.messageId' AS messageid,
    time_bucket(INTERVAL 5 SECONDS, arrived_at) AS batch_start
FROM (
    SELECT
        * EXCLUDE (payload, text, objects),
        len(objects)::int AS elements,
        unnest(range(len(objects)))::int AS position,
        unnest(objects) AS message
    FROM parsed
)
