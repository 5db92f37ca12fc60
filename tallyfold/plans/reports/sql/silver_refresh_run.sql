SELECT dataset, company AS corp, fiscal_year, count(*) AS n_rows,
       count(DISTINCT acc_id) AS n_accounts, total(value) AS amount
FROM (SELECT DISTINCT dataset, company, acc_id, acc_full, record, value,
             fiscal_year_of(day) AS fiscal_year
      FROM report_leaves JOIN companies USING (company)
      WHERE connected AND file_id IS NOT NULL
        AND period_start BETWEEN DATE '2017-10-01' AND DATE '2026-10-01')
WHERE fiscal_year BETWEEN 2018 AND 2026
GROUP BY ALL
