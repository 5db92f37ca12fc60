-- The last quote of each day.
SELECT 'USD' AS currency, utc_day(quoted_at) AS day, max(quoted_at) AS quoted_at,
       arg_max(fx, quoted_at) AS fx
FROM fx_rates WHERE fx IS NOT NULL GROUP BY ALL
