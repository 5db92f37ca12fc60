WITH uses AS (
    SELECT company, delivery_id, unnest(['Vendor', 'Customer', 'Farm']) AS entity,
           unnest([vendor_ref.value, customer_ref.value, farm_ref.value]) AS id
    FROM current_documents
    UNION
    SELECT company, delivery_id, unnest(['Account', 'Item', 'Class']),
           unnest([part.detail.account_ref.value, part.detail.item_ref.value,
                   part.detail.class_ref.value])
    FROM (SELECT company, delivery_id, unnest(line) AS part FROM current_documents)
)
SELECT company, entity AS dimension, id AS ref_id, count(DISTINCT delivery_id) AS n_documents,
       count(extracted_at) > 0 AS seen_before
FROM uses
ANTI JOIN current_objects USING (company, entity, id)
LEFT JOIN dimension_snapshots USING (company, entity, id)
WHERE id IS NOT NULL
GROUP BY ALL
