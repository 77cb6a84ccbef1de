-- The report that holds for each flight.
SELECT * FROM flight_reports
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC, report_id DESC) = 1
