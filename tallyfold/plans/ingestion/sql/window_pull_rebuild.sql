SELECT company, entity, id, page_id, pulled_at,
       CASE WHEN regexp_matches(raw ->> '$.MetaData.LastUpdatedTime', 'T.*(Z|[+-]\d\d:?\d\d)$')
            THEN try_cast(raw ->> '$.MetaData.LastUpdatedTime' AS TIMESTAMPTZ) END AS last_updated,
       json_text(raw -> 'DocNumber') AS doc_number,
       txn_date, fiscal_year_of(valid_date(txn_date)) AS fiscal_year,
       CASE WHEN json_type(raw, '$.TotalAmt') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(raw ->> 'TotalAmt' AS DECIMAL(18,2)) END AS total_amt,
       coalesce(json_array_length(raw, '$.Line'), 0)::INT AS n_lines
FROM (SELECT *, json_text(raw -> 'TxnDate') AS txn_date FROM window_documents)
SEMI JOIN (SELECT company, entity, window_start, window_end, max(pulled_at) AS pulled_at
           FROM readable_window_pages WHERE is_complete GROUP BY ALL)
    USING (company, entity, window_start, window_end, pulled_at)
WHERE is_used AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company, entity, id
    ORDER BY last_updated DESC NULLS LAST, pulled_at DESC, page_id DESC, position DESC) = 1
