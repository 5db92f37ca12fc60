WITH lines AS (
    SELECT fiscal_year, category, coalesce(group_name, 'Unmapped') AS workspace, corp, amount_cad
    FROM posted_lines JOIN fx_convert USING (line_id) JOIN account_classify USING (line_id)
    LEFT JOIN member_groups ON kind = 'workspace' AND member = corp
)
SELECT CASE WHEN corp IS NOT NULL THEN 'company' WHEN workspace IS NOT NULL THEN 'workspace'
            WHEN category IS NOT NULL THEN 'category' ELSE 'total' END AS level,
       fiscal_year, category, workspace, corp, count(*) AS n_lines,
       count(*) - count(amount_cad) AS n_unconverted, total(amount_cad) AS amount_cad
FROM lines GROUP BY fiscal_year, ROLLUP (category, workspace, corp)
