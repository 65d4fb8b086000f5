-- The feed's year as bulletin rows, beside the year before.
-- job: close_feed_year
-- uses: current_values, main_rows, stations
WITH closed AS (
    PIVOT (
        SELECT station_id, metric_type, format('adt_{:02d}', month_num) AS month, adt_value
        FROM current_values
        WHERE traffic_year = 2026
          AND metric_type IN ('ADT', 'AWT', 'ADT Tu-Th', 'ADT Sa', 'ADT Su', 'ADT HV', 'AWT HV', 'ADT HGV', 'AWT HGV')
    )
    ON month IN (adt_01, adt_02, adt_03, adt_04, adt_05, adt_06, adt_07, adt_08, adt_09, adt_10, adt_11, adt_12)
    USING max(adt_value)
), averaged AS (
    SELECT *, round_even((31 * (adt_01 + adt_03 + adt_05 + adt_07 + adt_08 + adt_10 + adt_12)
                          + 30 * (adt_04 + adt_06 + adt_09 + adt_11) + 28 * adt_02) / 365, 0) AS annual_avg
    FROM closed
)
SELECT y.station_id, s.station_name, s.canton, s.road, y.* EXCLUDE (station_id),
       p.annual_avg AS previous_annual_avg,
       round_even(p.annual_avg * 1.008, 0) AS projected_avg,
       100 * (y.annual_avg - p.annual_avg) / nullif(p.annual_avg, 0) AS growth_pct
FROM averaged y
LEFT JOIN stations s ON s.station_id = y.station_id
LEFT JOIN main_rows p ON p.station_id = y.station_id AND p.metric_type = y.metric_type
