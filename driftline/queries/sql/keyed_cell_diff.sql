-- with: loaded, exported
, left_cells AS (
    SELECT * FROM (FROM (SELECT DISTINCT * FROM loaded) QUALIFY count(*) OVER (PARTITION BY messageid) = 1)
    UNPIVOT INCLUDE NULLS (left_value FOR column_name IN (COLUMNS(* EXCLUDE (messageid))))
), right_cells AS (
    SELECT * FROM (FROM (SELECT DISTINCT * FROM exported) QUALIFY count(*) OVER (PARTITION BY messageid) = 1)
    UNPIVOT INCLUDE NULLS (right_value FOR column_name IN (COLUMNS(* EXCLUDE (messageid))))
)
SELECT messageid, column_name, left_value, right_value
FROM left_cells JOIN right_cells USING (messageid, column_name)
WHERE left_value IS DISTINCT FROM right_value
