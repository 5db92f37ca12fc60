SELECT line_id, day AS date_parsed, day IS NOT NULL AS is_valid_date, fiscal_year,
       (year(day) + (month(day) >= 10)::INT)::INT AS fiscal_year_oct, year_month_key,
       coalesce(fiscal_year IN (2023, 2024), false) AS in_scope
FROM typed_lines
