-- The distinct notes that name a station and a real period.
SELECT station_id, try_strptime(gap_from, '%d.%m.%Y')::DATE AS starts,
       try_strptime(gap_until, '%d.%m.%Y')::DATE AS ends,
       contains(lower(notes), 'winter') AS winter, contains(lower(notes), 'estimated') AS estimated
FROM (SELECT DISTINCT * FROM station_notes)
WHERE station_id IS NOT NULL AND year(starts) >= 1 AND starts <= ends
  AND regexp_full_match(gap_from, '\d\d[.]\d\d[.]\d{4}') AND regexp_full_match(gap_until, '\d\d[.]\d\d[.]\d{4}')
