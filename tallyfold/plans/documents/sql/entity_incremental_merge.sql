WITH versions AS (
    SELECT company, entity, id, meta_data.last_updated_time AS last_updated, txn_date, total_amt,
           len(line) AS n_lines
    FROM current_documents
    UNION ALL BY NAME
    FROM page_documents SEMI JOIN changed_since USING (page_id, position)
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
)
SELECT company, entity, id,
       CASE WHEN page_id IS NULL THEN 'kept'
            WHEN bool_or(page_id IS NULL) OVER document THEN 'updated'
            ELSE 'inserted' END AS origin,
       last_updated, txn_date, fiscal_year_of(valid_date(txn_date)) AS fiscal_year, total_amt,
       coalesce(n_lines, 0)::INT AS n_lines
FROM versions
WINDOW document AS (PARTITION BY company, entity, id)
QUALIFY row_number() OVER (document
    ORDER BY last_updated DESC NULLS LAST, page_id DESC NULLS LAST, position DESC) = 1
