-- Why each missing month is missing.
-- job: missing_month_causes
-- uses: station_months, noted_days
SELECT s.station_id, month_num, canton, count(DISTINCT day)::INT AS covered_days,
       CASE WHEN bool_or(winter) THEN 'winter closing' WHEN covered_days > 0 THEN 'noted outage' ELSE 'unexplained' END
           AS cause
FROM station_months s LEFT JOIN noted_days d ON d.station_id = s.station_id AND month(day) = month_num
WHERE adt IS NULL
GROUP BY s.station_id, month_num, canton
