-- A period opens with a note that no earlier one overlaps or touches. Each note belongs to the last such opening.
-- job: outage_periods
-- uses: valid_notes
WITH openings AS (
    SELECT DISTINCT station_id, starts AS period_start
    FROM valid_notes n
    WHERE NOT EXISTS (FROM valid_notes o WHERE o.station_id = n.station_id AND o.starts < n.starts
        AND o.ends + 1 >= n.starts)
)
SELECT n.station_id, period_start, max(ends) AS period_end, (period_end - period_start + 1)::INT AS n_days,
       count(*) AS n_notes, bool_or(winter) AS has_winter_closing
FROM valid_notes n ASOF JOIN openings o ON n.station_id = o.station_id AND n.starts >= o.period_start
GROUP BY n.station_id, period_start
