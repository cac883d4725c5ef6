WITH cells AS (
    SELECT 'leads' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM leads)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lead_forms', * FROM (SELECT COLUMNS(*)::VARCHAR FROM lead_forms)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'anomalias', * FROM (SELECT COLUMNS(*)::VARCHAR FROM anomalias)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), rules(table_name, column_name, rule, longest) AS (
    SELECT unnest(['leads', 'lead_forms']), *
    FROM (VALUES ('id', 'not_null', NULL), ('nombre', 'not_null', NULL),
                 ('email', 'not_null', NULL), ('id', 'unique', NULL),
                 ('nombre', 'max_length', 100), ('email', 'max_length', 100),
                 ('empresa', 'max_length', 100), ('interes', 'max_length', 100),
                 ('status', 'max_length', 20))
    UNION ALL
    SELECT 'anomalias', *
    FROM (VALUES ('id', 'not_null', NULL), ('alcaldia', 'not_null', NULL), ('id', 'unique', NULL),
                 ('alcaldia', 'max_length', 50))
)
SELECT table_name,
       column_name,
       rule,
       count(cells.table_name) AS rows_checked,
       CASE rule WHEN 'not_null' THEN rows_checked - count(value)
                 WHEN 'unique' THEN count(value) - count(DISTINCT value)
                 ELSE count(*) FILTER (length(value) > longest)
       END AS violations,
       violations = 0 AS passed
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
