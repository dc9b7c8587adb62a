-- Null, blank and padded values of every raw column.
WITH cells AS (
    SELECT 'leads' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM leads)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'opportunities', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM opportunities)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'expenses_advertising', *
    FROM expenses_advertising UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'expenses_salary_and_commissions', *
    FROM expenses_salary_and_commissions UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT
    d.table_name,
    d.column_name,
    CASE d.data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(d.data_type)
    END AS data_type,
    count(c.column_name) AS row_count,
    count(c.column_name) - count(v) AS null_count,
    count(*) FILTER (regexp_full_match(v, ' *')) AS blank_count,
    count(*) FILTER ((v LIKE ' %' OR v LIKE '% ') AND NOT regexp_full_match(v, ' *'))
        AS padded_count
FROM information_schema.columns d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
WHERE d.table_name IN (
    'leads', 'opportunities', 'expenses_advertising', 'expenses_salary_and_commissions'
)
GROUP BY ALL
