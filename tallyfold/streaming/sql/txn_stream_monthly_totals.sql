SELECT company, entity, month_of(day) AS year_month_key, count(*) AS n_documents,
       total(total_amt) AS amount
FROM current_documents GROUP BY ALL
