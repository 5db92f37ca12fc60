SELECT entity[1] || '-' || company || id || '-' || part.id AS transaction_id, count(*) AS n_lines,
       count(DISTINCT (company, entity, id)) > 1 AS across_documents,
       count(DISTINCT company) > 1 AS across_companies, total(part.amount) AS amount
FROM fact_lines
GROUP BY ALL HAVING count(*) > 1
