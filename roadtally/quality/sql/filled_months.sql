-- Readings with inner gaps interpolated, except on roads that close for the winter.
-- job: fill_missing_months
-- uses: stations, station_dimension
WITH bracketed AS (
    SELECT *,
           list_max([i FOR i IN range(1, month_num) IF m[i] IS NOT NULL]) AS a,
           list_min([i FOR i IN range(month_num + 1, 13) IF m[i] IS NOT NULL]) AS b
    FROM (SELECT station_id, m, generate_subscripts(m, 1)::INT AS month_num FROM stations)
)
SELECT station_id, month_num,
       coalesce(m[month_num], if(has_winter_closing, NULL, (m[a] * (b - month_num) + m[b] * (month_num - a)) / (b - a)))
           AS adt_value,
       CASE WHEN adt_value IS NULL THEN 'missing' WHEN m[month_num] IS NULL THEN 'interpolated' ELSE 'measured' END
           AS value_source
FROM bracketed JOIN station_dimension USING (station_id)
