SELECT line_id, value AS amount, l.currency,
       if(l.currency = 'CAD', 1, r.fx)::DECIMAL(10,4) AS rate, r.quoted_at,
       round(value::DECIMAL(28,2) * rate, 2)::DECIMAL(28,2) AS amount_cad,
       round(value::DECIMAL(28,2) * (CASE l.currency WHEN 'CAD' THEN 1
           WHEN 'USD' THEN (SELECT arg_max(fx, day) FROM closing_rates) END)::DECIMAL(10,4),
           2)::DECIMAL(28,2) AS amount_cad_latest
FROM (FROM posted_lines LEFT JOIN companies ON company = corp) l
ASOF LEFT JOIN closing_rates r ON l.currency = r.currency AND l.day >= r.day
