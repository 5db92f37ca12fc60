SELECT location, fiscal_year, coalesce(operation_mode, 'Unallocated') AS operation,
       total(if(record_type = 'original', amount, 0)) AS direct,
       total(if(record_type = 'original', 0, amount)) AS allocated, total(amount) AS profit
FROM operation_allocation
JOIN (SELECT line_id, fiscal_year FROM posted_lines) USING (line_id)
SEMI JOIN contract_members ON kind = 'ranch' AND member = location
GROUP BY ALL
