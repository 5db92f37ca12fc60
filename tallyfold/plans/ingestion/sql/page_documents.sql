-- The documents of readable pages, with their typed fields.
SELECT page_id, position::INT AS position, company, entity, window_start, raw,
       json_text(raw -> 'Id') AS id,
       json_text(raw -> 'DocNumber') AS doc_number,
       json_text(raw -> 'TxnDate') AS txn_date,
       json_text(raw -> '$.VendorRef.value') AS vendor_id,
       CASE WHEN json_type(raw, '$.TotalAmt') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(raw ->> 'TotalAmt' AS DECIMAL(18,2)) END AS total_amt,
       CASE WHEN regexp_matches(raw ->> '$.MetaData.LastUpdatedTime', 'T.*(Z|[+-]\d\d:?\d\d)$')
            THEN try_cast(raw ->> '$.MetaData.LastUpdatedTime' AS TIMESTAMPTZ) END AS last_updated,
       CASE WHEN json_type(raw, '$.Line') = 'ARRAY'
            THEN json_array_length(raw, '$.Line')::INT END AS n_lines
FROM (SELECT *, unnest(listed) AS raw, generate_subscripts(listed, 1) - 1 AS position
      FROM checked_pages)
WHERE json_type(raw) = 'OBJECT'
