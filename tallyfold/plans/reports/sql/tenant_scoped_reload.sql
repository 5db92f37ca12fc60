WITH fresh AS (
    SELECT DISTINCT company AS corp, acc_id, acc_full, record, value, 2025 AS fiscal_year
    FROM report_leaves JOIN companies USING (company)
    WHERE connected AND currency = 'USD' AND file_id IS NOT NULL AND dataset = 'pl'
      AND period_start BETWEEN DATE '2024-10-01' AND DATE '2025-10-01'
      AND fiscal_year_of(day) = 2025
)
SELECT corp, fiscal_year, count(*) AS n_rows, count(line_id) AS n_old, total(value) AS amount
FROM (SELECT corp, fiscal_year, value, line_id
      FROM typed_lines ANTI JOIN fresh USING (corp, fiscal_year) WHERE day IS NOT NULL
      UNION ALL
      SELECT corp, fiscal_year, value, NULL FROM fresh)
GROUP BY ALL
