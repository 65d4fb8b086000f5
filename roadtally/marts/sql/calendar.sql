-- The months of the bulletin year.
SELECT month(first_day)::INT AS month_num, monthname(first_day) AS month_name, 'Q' || quarter(first_day) AS quarter,
       CASE WHEN month_num IN (12, 1, 2) THEN 'Winter' WHEN month_num <= 5 THEN 'Spring'
            WHEN month_num <= 8 THEN 'Summer' ELSE 'Autumn' END AS season
FROM (SELECT make_date(2025, unnest(range(1, 13)), 1) AS first_day)
