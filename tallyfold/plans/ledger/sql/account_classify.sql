SELECT line_id, acc_number, rule_id, coalesce(category, 'Unclassified') AS category
FROM (SELECT *, try_cast(regexp_extract(acc_full, '^(\d{1,18}) ', 1) AS BIGINT) AS acc_number
      FROM typed_lines)
LEFT JOIN account_rules
    ON (number_from IS NULL OR acc_number >= number_from)
    AND (number_to IS NULL OR acc_number <= number_to)
    AND (name_contains IS NULL OR contains(lower(acc_full), lower(name_contains)))
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY priority, rule_id) = 1
