-- Readings outside their canton's fences.
-- job: canton_box_outliers
-- uses: fenced_readings
SELECT station_id, month_num, canton, adt AS adt_value, 'low' AS side, low_fence AS fence
FROM fenced_readings WHERE adt < low_fence
UNION ALL
SELECT station_id, month_num, canton, adt, 'high', high_fence FROM fenced_readings WHERE adt > high_fence
