SELECT corp, fiscal_year, acc_id, count(*) AS n_rows, count(*) - count(value) AS n_bad_amounts,
       total(value) AS net_amount
FROM silver_rows WHERE dataset = 'pl' AND fiscal_year IN (2025, 2026)
GROUP BY ALL
