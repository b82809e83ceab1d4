"""Reference SQL (DuckDB dialect) for the operational airline reports, default parameters.

The approximate reports have exact counterparts here (``EXACT_*``); tests check the
estimates against them within the stated error bounds.
"""


def _secs(c: str) -> str:
    return f"(epoch_us({c}) // 1000000)"


def _utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


FLIGHT_LOAD_FACTOR_SQL = """
WITH b AS (SELECT flight_id, count(DISTINCT ticket_no) AS booked FROM ticket_flights GROUP BY flight_id),
s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY aircraft_code)
SELECT f.flight_id, f.aircraft_code, CAST(coalesce(b.booked, 0) AS BIGINT) AS booked,
       CAST(coalesce(s.seats, 0) AS BIGINT) AS seats,
       CASE WHEN coalesce(s.seats, 0) > 0 THEN coalesce(b.booked, 0) / s.seats END AS load_factor
FROM flights f LEFT JOIN b ON b.flight_id = f.flight_id LEFT JOIN s ON s.aircraft_code = f.aircraft_code
"""

OVERBOOKED_FLIGHT_CLASSES_SQL = """
WITH b AS (SELECT tf.flight_id, tf.fare_conditions, count(DISTINCT tf.ticket_no) AS booked
           FROM ticket_flights tf WHERE tf.flight_id IN (SELECT flight_id FROM flights)
           GROUP BY tf.flight_id, tf.fare_conditions),
c AS (SELECT aircraft_code, fare_conditions, count(*) AS capacity FROM seats GROUP BY aircraft_code, fare_conditions)
SELECT b.flight_id, b.fare_conditions, b.booked, CAST(coalesce(c.capacity, 0) AS BIGINT) AS capacity
FROM b JOIN flights f ON f.flight_id = b.flight_id
LEFT JOIN c ON c.aircraft_code = f.aircraft_code AND c.fare_conditions = b.fare_conditions
WHERE b.booked > coalesce(c.capacity, 0)
"""

ROUTE_ON_TIME_STATS_SQL = f"""
SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) FILTER (WHERE actual_arrival <= scheduled_arrival + INTERVAL 15 MINUTE) AS on_time,
       count(*) FILTER (WHERE actual_arrival <= scheduled_arrival + INTERVAL 15 MINUTE) / count(*) AS on_time_share,
       avg({_secs('actual_arrival')} - {_secs('scheduled_arrival')}) AS mean_delay_seconds
FROM flights WHERE status = 'Arrived' AND actual_arrival IS NOT NULL
GROUP BY departure_airport, arrival_airport
"""

AIRPORT_DAILY_DEPARTURES_SQL = f"""
SELECT departure_airport, {_utc_date('actual_departure')} AS day, count(*) AS departures
FROM flights WHERE status <> 'Cancelled' AND actual_departure IS NOT NULL GROUP BY 1, 2
"""

PASSENGER_ITINERARIES_SQL = """
WITH p AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
j AS (SELECT p.ticket_no, t.passenger_id, f.flight_id, f.scheduled_departure, f.scheduled_arrival,
             f.departure_airport || '-' || f.arrival_airport AS leg
      FROM p JOIN tickets t ON t.ticket_no = p.ticket_no JOIN flights f ON f.flight_id = p.flight_id)
SELECT ticket_no, passenger_id, count(*) AS segments, min(scheduled_departure) AS first_departure,
       max(scheduled_arrival) AS last_arrival,
       string_agg(leg, ' ' ORDER BY scheduled_departure, flight_id) AS route
FROM j GROUP BY ticket_no, passenger_id
"""

REVENUE_BY_FARE_CLASS_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {_utc_date('f.scheduled_departure')}) AS DATE) AS month, tf.fare_conditions,
       count(*) AS segments, CAST(sum(tf.amount) AS DECIMAL(20,2)) AS revenue
FROM ticket_flights tf JOIN flights f ON f.flight_id = tf.flight_id
WHERE f.status <> 'Cancelled' GROUP BY 1, 2
"""

FREQUENT_FLYERS_SQL = """
WITH d AS (SELECT t.passenger_id, count(DISTINCT tf.flight_id) AS flights
           FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no
           JOIN flights f ON f.flight_id = tf.flight_id WHERE f.status = 'Arrived' GROUP BY t.passenger_id)
SELECT passenger_id, flights, CAST(row_number() OVER (ORDER BY flights DESC, passenger_id) AS INTEGER) AS rank
FROM d ORDER BY flights DESC, passenger_id LIMIT 100
"""

BOOKING_SIZE_HISTOGRAM_SQL = """
WITH s AS (SELECT b.book_ref, count(t.ticket_no) AS size FROM bookings b LEFT JOIN tickets t ON t.book_ref = b.book_ref
           GROUP BY b.book_ref)
SELECT size, count(*) AS bookings FROM s GROUP BY size
"""

AIRCRAFT_UTILIZATION_SQL = f"""
WITH d AS (SELECT aircraft_code, {_utc_date('actual_departure')} AS day, count(*) AS flights,
                  sum({_secs('actual_arrival')} - {_secs('actual_departure')}) / 3600 AS block_hours
           FROM flights WHERE status = 'Arrived' AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
           GROUP BY 1, 2)
SELECT d.aircraft_code, a.model, d.day, d.flights, CAST(d.block_hours AS DOUBLE) AS block_hours
FROM d LEFT JOIN aircrafts a ON a.aircraft_code = d.aircraft_code
"""

PASSENGER_TOTALS_SQL = f"""
SELECT t.passenger_id,
       count(*) FILTER (WHERE f.status <> 'Cancelled') AS segments,
       CAST(sum(tf.amount) FILTER (WHERE f.status <> 'Cancelled') AS DECIMAL(20,2)) AS spend,
       CAST(coalesce(sum({_secs('f.actual_arrival')} - {_secs('f.actual_departure')})
                     FILTER (WHERE f.status = 'Arrived'), 0) AS BIGINT) AS arrived_seconds
FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no JOIN flights f ON f.flight_id = tf.flight_id
GROUP BY t.passenger_id
"""

AIRPORT_CANCELLATION_RATES_SQL = """
SELECT departure_airport, cancelled, operated, cancelled / (cancelled + operated) AS rate FROM (
  SELECT departure_airport, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
         count(*) FILTER (WHERE status IN ('Arrived', 'Departed')) AS operated
  FROM flights GROUP BY departure_airport)
WHERE cancelled + operated > 0
"""

DAILY_BOOKINGS_SQL = f"""
SELECT {_utc_date('book_date')} AS day, count(*) AS bookings, CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount
FROM bookings GROUP BY 1
"""

ROUTE_REVENUE_SQL = """
WITH s AS (SELECT flight_id, count(*) AS n, sum(amount) AS amount FROM ticket_flights GROUP BY flight_id)
SELECT f.departure_airport, f.arrival_airport, count(*) AS flights,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS segments, CAST(sum(s.amount) AS DECIMAL(20,2)) AS revenue
FROM flights f LEFT JOIN s ON s.flight_id = f.flight_id WHERE f.status = 'Arrived'
GROUP BY f.departure_airport, f.arrival_airport
"""

CANCELLED_SEGMENT_CONTACTS_SQL = """
SELECT DISTINCT f.flight_id, f.flight_no, f.scheduled_departure, t.ticket_no, t.passenger_id, t.passenger_name,
       t.contact_data
FROM ticket_flights tf JOIN flights f ON f.flight_id = tf.flight_id JOIN tickets t ON t.ticket_no = tf.ticket_no
WHERE f.status = 'Cancelled'
"""

EXACT_DISTINCT_PASSENGERS_BY_ROUTE_SQL = """
SELECT f.departure_airport, f.arrival_airport, count(DISTINCT t.passenger_id) AS passengers
FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no JOIN flights f ON f.flight_id = tf.flight_id
WHERE f.status = 'Arrived' GROUP BY 1, 2
"""

# The exact q-quantile: the smallest value with at least q * n values at or below it.
EXACT_DELAY_QUANTILES_SQL = f"""
WITH d AS (SELECT departure_airport, {_secs('actual_departure')} - {_secs('scheduled_departure')} AS delay
           FROM flights WHERE status IN ('Departed', 'Arrived') AND actual_departure IS NOT NULL),
r AS (SELECT departure_airport, delay, count(*) OVER (PARTITION BY departure_airport) AS n,
             row_number() OVER (PARTITION BY departure_airport ORDER BY delay) AS k FROM d)
SELECT departure_airport, max(n) AS flights,
       min(delay) FILTER (WHERE k >= 0.5 * n) AS p50_delay, min(delay) FILTER (WHERE k >= 0.9 * n) AS p90_delay
FROM r GROUP BY departure_airport
"""

EXACT_BOOKING_AMOUNT_QUANTILES_SQL = f"""
WITH d AS (SELECT CAST(date_trunc('month', {_utc_date('book_date')}) AS DATE) AS month, CAST(total_amount AS DOUBLE) AS v
           FROM bookings),
r AS (SELECT month, v, count(*) OVER (PARTITION BY month) AS n,
             row_number() OVER (PARTITION BY month ORDER BY v) AS k FROM d)
SELECT month, max(n) AS bookings, min(v) FILTER (WHERE k >= 0.5 * n) AS p50_amount,
       min(v) FILTER (WHERE k >= 0.99 * n) AS p99_amount
FROM r GROUP BY month
"""
