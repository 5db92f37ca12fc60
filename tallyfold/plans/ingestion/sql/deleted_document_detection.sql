WITH judged AS (
    SELECT company, entity, id, txn_date, total_amt, window_start, window_end, pulled_at
    FROM current_documents JOIN readable_window_pages USING (company, entity)
    WHERE is_complete AND day >= window_start AND day < window_end AND pulled_at > extracted_at
    QUALIFY row_number() OVER (PARTITION BY company, entity, id
                               ORDER BY pulled_at DESC, window_start DESC, window_end) = 1
), returned AS (
    SELECT company, entity, window_start, window_end, pulled_at, list(id) AS ids
    FROM window_documents WHERE is_used GROUP BY ALL
)
SELECT judged.*,
       CASE WHEN EXISTS (FROM window_documents w
                         WHERE w.company = judged.company AND w.entity = judged.entity
                           AND w.id = judged.id AND w.pulled_at >= judged.pulled_at) THEN 'moved'
            WHEN list_count(ids) < len(ids) THEN 'uncertain'
            ELSE 'deleted' END AS status
FROM judged LEFT JOIN returned USING (company, entity, window_start, window_end, pulled_at)
WHERE NOT coalesce(list_contains(ids, id), false)
