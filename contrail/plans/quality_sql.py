"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

DISTINCT_SEGMENTS_SQL = "SELECT DISTINCT * FROM ticket_flights"

SEGMENT_INTEGRITY_REPORT_SQL = """
SELECT (SELECT count(*) FROM ticket_flights) AS rows,
       (SELECT count(*) FROM ticket_flights) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_flights))
         AS repeated_rows,
       (SELECT count(*) FROM (SELECT ticket_no, flight_id FROM (SELECT DISTINCT * FROM ticket_flights)
                              GROUP BY ticket_no, flight_id HAVING count(*) > 1)) AS conflicting_keys,
       (SELECT count(*) FROM ticket_flights WHERE flight_id NOT IN (SELECT flight_id FROM flights))
         AS unknown_flight,
       (SELECT count(*) FROM ticket_flights WHERE ticket_no NOT IN (SELECT ticket_no FROM tickets))
         AS unknown_ticket,
       (SELECT count(*) FROM ticket_flights WHERE amount IS NULL) AS null_amount,
       (SELECT count(*) FROM ticket_flights WHERE amount = 0) AS zero_amount
"""

PASSENGER_CONTACT_CONFLICTS_SQL = """
SELECT passenger_id, count(DISTINCT passenger_name) AS names, count(DISTINCT contact_data) AS contacts,
       count(*) AS tickets, count(*) FILTER (WHERE contact_data IS NULL) AS null_contacts
FROM tickets GROUP BY passenger_id
HAVING count(DISTINCT passenger_name) > 1 OR count(DISTINCT contact_data) > 1
"""

PASSENGER_CONTACTS_PARSED_SQL = """
SELECT ticket_no, passenger_id,
       CASE WHEN ok THEN json_extract_string(contact_data, '$.phone') END AS phone,
       CASE WHEN ok THEN json_extract_string(contact_data, '$.email') END AS email,
       ok AS contact_valid
FROM (SELECT *, CASE WHEN contact_data IS NULL THEN NULL
                     ELSE coalesce(json_valid(contact_data) AND json_type(contact_data) = 'OBJECT', false) END AS ok
      FROM tickets)
"""

FLIGHTS_VALIDATION_QUARANTINE_SQL = """
SELECT flight_id, reason IS NULL AS valid, reason FROM (
  SELECT f.flight_id, CASE
    WHEN NOT coalesce(f.status IN ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived', 'Cancelled'), false)
      THEN 'R1'
    WHEN (f.actual_departure IS NOT NULL) <> (f.status IN ('Departed', 'Arrived')) THEN 'R2'
    WHEN (f.actual_arrival IS NOT NULL) <> (f.status = 'Arrived') THEN 'R3'
    WHEN NOT coalesce(f.scheduled_arrival > f.scheduled_departure, false) THEN 'R4'
    WHEN f.actual_arrival IS NOT NULL AND f.actual_departure IS NOT NULL
         AND NOT (f.actual_arrival > f.actual_departure) THEN 'R5'
    WHEN f.departure_airport NOT IN (SELECT airport_code FROM airports)
         OR f.arrival_airport NOT IN (SELECT airport_code FROM airports) THEN 'R6'
  END AS reason FROM flights f)
"""
