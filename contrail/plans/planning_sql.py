"""Reference SQL (DuckDB dialect) for the schedule planning jobs, default parameters."""

ROUTE_LOAD_TREND_SQL = """
WITH c AS (SELECT flight_id, sum(seats) AS seats FROM flight_capacity GROUP BY flight_id),
b AS (SELECT flight_id, count(DISTINCT ticket_no) AS booked FROM ticket_flights GROUP BY flight_id),
w AS (SELECT f.departure_airport, f.arrival_airport,
             CAST(date_trunc('week', CAST(timezone('UTC', f.scheduled_departure) AS DATE)) AS DATE) AS week,
             count(*) AS flights, CAST(sum(c.seats) AS BIGINT) AS seats, CAST(sum(coalesce(b.booked, 0)) AS BIGINT) AS booked
      FROM flights f JOIN c ON c.flight_id = f.flight_id LEFT JOIN b ON b.flight_id = f.flight_id
      WHERE f.status <> 'Cancelled' GROUP BY 1, 2, 3),
l AS (SELECT *, CASE WHEN seats > 0 THEN booked / seats END AS load_factor FROM w)
SELECT *, load_factor - lag(load_factor) OVER (PARTITION BY departure_airport, arrival_airport ORDER BY week) AS change FROM l
"""

REBOOKING_OPTIONS_SQL = """
WITH s AS (SELECT DISTINCT ticket_no, flight_id, fare_conditions FROM ticket_flights),
b AS (SELECT flight_id, fare_conditions, count(*) AS booked FROM s GROUP BY flight_id, fare_conditions)
SELECT s.ticket_no, s.flight_id, s.fare_conditions, o.flight_id AS option_flight_id,
       o.scheduled_departure AS option_departure, CAST(k.seats - coalesce(b.booked, 0) AS BIGINT) AS free_seats
FROM s JOIN flights f ON f.flight_id = s.flight_id AND f.status = 'Cancelled'
JOIN flights o ON o.departure_airport = f.departure_airport AND o.arrival_airport = f.arrival_airport
     AND o.status <> 'Cancelled' AND o.scheduled_departure > f.scheduled_departure
     AND o.scheduled_departure <= f.scheduled_departure + INTERVAL 48 HOUR
JOIN flight_capacity k ON k.flight_id = o.flight_id AND k.fare_conditions = s.fare_conditions
LEFT JOIN b ON b.flight_id = o.flight_id AND b.fare_conditions = s.fare_conditions
WHERE k.seats - coalesce(b.booked, 0) >= 1
"""
