SELECT page_id, position, company, entity, id, last_updated, mark
FROM page_documents
LEFT JOIN (SELECT company, dataset AS entity, max(loaded_at) AS mark FROM load_log
           WHERE status = 'success' AND source = 'books' GROUP BY ALL) USING (company, entity)
WHERE mark IS NULL OR last_updated > mark
