-- A row per readable gate report, target and gate.
-- job: export_quality_gates
WITH reports AS (
    SELECT report_id, if(json_valid(report_json), report_json, NULL)::JSON AS report FROM gate_reports
), targets AS (
    SELECT report_id, report, unnest(json_keys(report, '$.gates')) AS target_month FROM reports
), gates AS (
    SELECT *, report -> 'gates' -> target_month -> gate_name AS gate
    FROM (SELECT *, unnest(['r2', 'mape', 'worst_canton', 'worst_station']) AS gate_name FROM targets)
)
SELECT report_id, target_month, gate_name,
       CASE WHEN (gate -> 'pass')::VARCHAR IN ('true', '"True"') THEN 'PASS'
            WHEN (gate -> 'pass')::VARCHAR IN ('false', '"False"') THEN 'FAIL' ELSE 'UNKNOWN' END AS status,
       try_cast(gate ->> 'threshold' AS DOUBLE) AS threshold,
       try_cast(gate ->> if(gate_name LIKE 'worst%', 'mape', 'value') AS DOUBLE) AS actual_value,
       coalesce(gate ->> 'canton', gate ->> 'station', '') AS notes,
       try_cast((report -> 'overall_pass')::VARCHAR AS BOOLEAN) AS overall_pass
FROM gates
WHERE json_type(gate) = 'OBJECT'
