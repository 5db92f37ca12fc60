WITH used AS (
    SELECT 'ledger' AS comparison, location, count(DISTINCT line_id) AS n_rows
    FROM ledger_lines GROUP BY ALL
    UNION ALL
    SELECT 'herd', master_location, count(*) FROM herd_inventory GROUP BY ALL
), listed AS (
    SELECT if(kind = 'ranch', 'herd', 'ledger') AS comparison, member AS location, group_name
    FROM member_groups WHERE kind IN ('location', 'ranch')
)
SELECT comparison, location, if(n_rows IS NULL, 'contract_only', 'data_only') AS side,
       coalesce(n_rows, 0) AS n_rows
FROM used FULL JOIN listed USING (comparison, location)
WHERE location <> '' AND (used.n_rows IS NULL OR group_name IS NULL)
