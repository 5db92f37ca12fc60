SELECT delivery_id, line_pos::INT AS line_pos, company, entity, id, part.id AS line_id,
       part.detail_type AS line_detail_type, part.amount AS line_amount,
       part.description AS line_description,
       part.detail.account_ref.value AS line_detail_account_ref_value,
       part.detail.item_ref.value AS line_detail_item_ref_value,
       part.detail.class_ref.value AS line_detail_class_ref_value,
       part.detail.posting_type AS line_detail_posting_type,
       part.detail.entity.type AS line_detail_entity_type,
       part.detail.entity.value AS line_detail_entity_value
FROM (SELECT *, unnest(line) AS part, generate_subscripts(line, 1) - 1 AS line_pos
      FROM txn_documents)
WHERE part.id IS NOT NULL
  AND coalesce(part.detail_type, '') NOT IN ('DescriptionOnly', 'SubTotalLineDetail')
