-- The flight table after all reports.
SELECT * EXCLUDE (report_id, reported_at, received_at), report_id FROM $latest_reports
UNION ALL BY NAME
SELECT * FROM flights ANTI JOIN flight_reports USING (flight_id)
