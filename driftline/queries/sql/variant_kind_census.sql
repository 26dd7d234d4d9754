WITH cells AS (
    SELECT column_name, text, CASE WHEN json_valid(text) THEN json_type(text) END AS json_type
    FROM loaded_messages
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (traits, context_locale, properties_revenue, properties_gift, properties_products)
    )
), counted AS (
    SELECT
        column_name,
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN json_type IS NULL THEN 'invalid'
            WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type)
            WHEN text::double = floor(text::double) THEN 'integer'
            ELSE 'fraction'
        END AS kind,
        count(*) AS table_rows
    FROM cells
    GROUP BY ALL
)
SELECT
    *,
    count(*) FILTER (kind NOT IN ('missing', 'null')) OVER same_column = 1
        AND NOT bool_or(kind = 'invalid') OVER same_column AS uniform
FROM counted
WINDOW same_column AS (PARTITION BY column_name)
