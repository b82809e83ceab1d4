"""Reference SQL (DuckDB dialect) for the timetable checks."""

IMPOSSIBLE_BOOKINGS_SQL = """
WITH s AS (SELECT DISTINCT passenger_id, ticket_no, flight_id, scheduled_departure AS d, scheduled_arrival AS a
           FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
           WHERE status <> 'Cancelled')
SELECT x.passenger_id, x.ticket_no, x.flight_id, y.ticket_no AS other_ticket_no, y.flight_id AS other_flight_id
FROM s x JOIN s y ON x.passenger_id = y.passenger_id AND (x.flight_id, x.ticket_no) < (y.flight_id, y.ticket_no)
WHERE x.flight_id = y.flight_id OR (x.d < y.a AND y.d < x.a)
"""

FLEET_REQUIREMENTS_SQL = """
WITH f AS (SELECT * FROM flights WHERE status <> 'Cancelled'),
m AS (SELECT aircraft_code, departure_airport AS airport_code, scheduled_departure AS moment, 1 AS o, 0 AS b FROM f
      UNION ALL
      SELECT aircraft_code, arrival_airport, scheduled_arrival + INTERVAL 45 MINUTE, 0, 1 FROM f),
r AS (SELECT *, sum(o - b) OVER (PARTITION BY aircraft_code, airport_code ORDER BY moment) AS missing FROM m)
SELECT aircraft_code, airport_code, CAST(sum(o) AS BIGINT) AS departures, CAST(sum(b) AS BIGINT) AS arrivals,
       CAST(greatest(max(missing), 0) AS BIGINT) AS aircraft_needed
FROM r GROUP BY aircraft_code, airport_code
"""
