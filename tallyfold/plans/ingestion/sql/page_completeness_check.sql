WITH used AS (
    FROM checked_pages WHERE problem IS NULL AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY company, entity, window_start, page_no
                               ORDER BY fetched_at DESC, page_id DESC) = 1
), pulls AS (
    SELECT company, entity, window_start, count(page_no) AS n_pages,
           coalesce(sum(n_documents), 0)::BIGINT AS n_documents,
           coalesce(max(page_no), 0) AS last_page, list(page_no) AS numbers,
           coalesce(arg_max(n_documents >= max_results, page_no), true) AS may_go_on
    FROM (SELECT DISTINCT company, entity, window_start FROM entity_pages)
    LEFT JOIN used USING (company, entity, window_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (numbers, may_go_on),
       coalesce(list_min([n FOR n IN range(1, last_page) IF NOT list_contains(numbers, n)]),
                if(may_go_on, last_page + 1, NULL))::INT AS resume_page,
       resume_page IS NULL AS complete
FROM pulls
