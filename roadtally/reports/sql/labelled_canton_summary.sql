-- The region summary for dashboards.
-- job: export_region_summary
-- uses: canton_summary, canton_labels
SELECT canton_summary.*, label AS canton_display FROM canton_summary JOIN canton_labels USING (canton)
