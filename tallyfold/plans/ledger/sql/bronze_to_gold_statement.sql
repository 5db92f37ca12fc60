WITH lines AS (
    SELECT s.*, currency,
           coalesce(nullif(record['location'], ''), nullif(record['farm'], '')) AS location
    FROM silver_rows s LEFT JOIN companies ON company = corp
    WHERE dataset = 'pl' AND fiscal_year IN (2025, 2026) AND value IS NOT NULL
), categories AS (
    SELECT acc_full, first(category ORDER BY priority, rule_id) AS category
    FROM (SELECT DISTINCT acc_full,
                 try_cast(regexp_extract(acc_full, '^(\d{1,18}) ', 1) AS BIGINT) AS acc_number
          FROM lines)
    JOIN account_rules
        ON (number_from IS NULL OR acc_number >= number_from)
        AND (number_to IS NULL OR acc_number <= number_to)
        AND (name_contains IS NULL OR contains(lower(acc_full), lower(name_contains)))
    GROUP BY acc_full
), converted AS (
    SELECT l.*, if(l.currency = 'CAD', value, round(value::DECIMAL(28,2) * fx, 2)) AS in_cad
    FROM lines l ASOF LEFT JOIN closing_rates r ON l.currency = r.currency AND l.day >= r.day
)
SELECT fiscal_year, coalesce(group_name, 'Unmapped') AS location_group,
       coalesce(category, 'Unclassified') AS category, count(*) AS n_rows,
       count(*) - count(in_cad) AS n_unconverted, total(in_cad) AS amount_cad
FROM converted
LEFT JOIN categories USING (acc_full)
LEFT JOIN member_groups ON kind = 'location' AND member = location
GROUP BY ALL
