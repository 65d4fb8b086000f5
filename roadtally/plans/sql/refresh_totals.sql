-- Control totals of a build from the delivered files.
-- job: full_refresh
-- uses: annual_results, station_notes, mart_totals
SELECT * FROM mart_totals
UNION ALL SELECT 'raw_annual', count(*), sum(annual_avg) FROM annual_results
UNION ALL SELECT 'raw_classes', count(*), sum(annual_avg) FROM newest_bulletin_rows WHERE kind = 'classes'
UNION ALL SELECT 'raw_notes', count(*), NULL FROM station_notes
UNION ALL SELECT 'predict_traffic', count(*), sum(round_even(annual_avg * 1.008, 0))
          FROM stations SEMI JOIN feature_matrix USING (station_id)
