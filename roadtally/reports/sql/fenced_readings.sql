-- The regional readings beside their canton's quartiles and box-plot fences.
-- uses: station_months
WITH boxes AS (
    SELECT canton, quantile_cont(adt, 0.25) AS q1, quantile_cont(adt, 0.5) AS median, quantile_cont(adt, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM station_months
    WHERE is_romandy
    GROUP BY canton
)
SELECT * FROM station_months JOIN boxes USING (canton) WHERE adt IS NOT NULL
