WITH RECURSIVE links AS (
    SELECT unnest([a.delivery_id, b.delivery_id]) AS here,
           unnest([b.delivery_id, a.delivery_id]) AS there
    FROM (SELECT company, delivery_id, unnest(linked_txn) AS link FROM current_documents) a
    JOIN current_documents b
        ON b.company = a.company AND b.entity = a.link.txn_type AND b.id = a.link.txn_id
), reached AS (
    SELECT delivery_id AS start, delivery_id AS here FROM current_documents
    UNION
    SELECT start, there FROM reached JOIN links USING (here)
)
SELECT d.company, d.entity, d.id, min(o.entity) AS group_entity,
       first(o.id ORDER BY o.entity, o.id) AS group_id, count(*) AS group_size,
       total(if(o.entity = 'Payment', o.total_amt, 0)) AS payment_total
FROM reached
JOIN current_documents d ON d.delivery_id = start
JOIN current_documents o ON o.delivery_id = here
GROUP BY d.company, d.entity, d.id
