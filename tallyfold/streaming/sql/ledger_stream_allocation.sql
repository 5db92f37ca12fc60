SELECT location, year_month_key, operation_mode, count(*) AS n_lines,
       total(greatest(amount, 0)) AS credits, total(least(amount, 0)) AS debits
FROM operation_allocation WHERE record_type = 'synthetic_split'
GROUP BY ALL
