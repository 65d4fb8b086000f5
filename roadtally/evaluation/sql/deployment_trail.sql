-- Each gate report's decision, the approval that was live after it and the failures since.
-- job: deployment_gate_audit
WITH fields AS (
    SELECT report_id, (report -> 'overall_pass')::VARCHAR AS passed, report ->> 'generated_at' AS written
    FROM (SELECT report_id, if(json_valid(report_json), report_json, NULL)::JSON AS report FROM gate_reports)
), readable AS (
    SELECT report_id, passed = 'true' AS deployed, try_cast(written AS TIMESTAMPTZ) AS generated_at
    FROM fields
    WHERE passed IN ('true', 'false') AND generated_at IS NOT NULL
      AND regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
), eras AS (
    SELECT *, count(*) FILTER (deployed) OVER (ORDER BY generated_at, report_id) AS era FROM readable
), trail AS (
    SELECT *, max(report_id) FILTER (deployed) OVER since AS live_report_id,
           max(generated_at) FILTER (deployed) OVER since AS live_since,
           count(*) FILTER (NOT deployed) OVER since AS failures_in_row
    FROM eras
    WINDOW since AS (PARTITION BY era ORDER BY generated_at, report_id)
)
SELECT report_id, CASE deployed WHEN true THEN 'deploy' WHEN false THEN 'block' ELSE 'unreadable' END AS decision,
       generated_at, live_report_id, live_since, failures_in_row, failures_in_row >= 2 AS alert
FROM gate_reports LEFT JOIN trail USING (report_id)
