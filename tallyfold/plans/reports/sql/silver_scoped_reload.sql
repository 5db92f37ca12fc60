WITH fresh AS (FROM silver_rows WHERE dataset = 'pl' AND fiscal_year IN (2025, 2026))
SELECT corp, fiscal_year, count(*) AS n_rows, count(line_id) AS n_old, total(value) AS amount
FROM (SELECT corp, fiscal_year, value, line_id
      FROM typed_lines ANTI JOIN fresh USING (fiscal_year) WHERE day IS NOT NULL
      UNION ALL
      SELECT corp, fiscal_year, value, NULL FROM fresh)
GROUP BY ALL
