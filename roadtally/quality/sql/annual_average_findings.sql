-- Yearly figures that the months do not bear out.
-- job: annual_average_check
-- uses: station_months
WITH years AS (
    SELECT station_id, months_with_data, annual_avg,
           if(count(adt) = 12, sum(adt * day(last_day(make_date(2025, month_num, 1)))) / 365, NULL) AS computed_avg
    FROM station_months
    GROUP BY ALL
)
SELECT *,
       CASE WHEN coalesce(annual_avg, computed_avg) IS NULL THEN NULL
            WHEN annual_avg IS NULL THEN 'not published'
            WHEN computed_avg IS NULL THEN 'months missing'
            WHEN abs(annual_avg - computed_avg) > greatest(1, abs(computed_avg) / 100) THEN 'mismatch' END AS finding
FROM years
WHERE finding IS NOT NULL
