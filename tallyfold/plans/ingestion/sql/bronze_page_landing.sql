SELECT company, entity, year(window_start)::INT AS year, month(window_start)::INT AS month,
       count(*) - count(problem) AS n_pages,
       sum(if(problem IS NULL, strlen(payload), 0))::BIGINT AS n_bytes,
       sum(n_documents)::BIGINT AS n_documents, count(problem) AS n_rejected
FROM checked_pages
GROUP BY ALL
