WITH newest AS (
    FROM page_documents WHERE id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company, entity, id ORDER BY last_updated DESC, page_id DESC) = 1
), marks AS (
    SELECT company, dataset AS entity, max(loaded_at) AS mark FROM load_log
    WHERE status = 'success' AND source = 'books' GROUP BY ALL
)
SELECT company, entity, id, last_updated, page_id, mark,
       meta_data.last_updated_time AS stored_update
FROM newest JOIN marks USING (company, entity)
LEFT JOIN current_documents USING (company, entity, id)
WHERE last_updated <= mark AND coalesce(stored_update < last_updated, true)
