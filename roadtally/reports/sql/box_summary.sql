-- Box-plot figures per regional canton.
-- job: canton_box_summary
-- uses: fenced_readings
SELECT canton, count(*) AS n_values, least(q1, min(adt) FILTER (adt >= low_fence)) AS whisker_low, q1, median, q3,
       greatest(q3, max(adt) FILTER (adt <= high_fence)) AS whisker_high,
       count(*) FILTER (adt < low_fence OR adt > high_fence) AS n_outliers
FROM fenced_readings
GROUP BY canton, q1, median, q3
