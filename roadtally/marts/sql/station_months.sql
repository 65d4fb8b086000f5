-- Twelve rows for each station, with that month's ADT.
-- uses: stations, calendar
SELECT * EXCLUDE (m)
FROM (SELECT *, generate_subscripts(m, 1)::INT AS month_num, unnest(m) AS adt FROM stations)
JOIN calendar USING (month_num)
