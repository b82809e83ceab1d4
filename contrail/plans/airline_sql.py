"""Reference SQL (DuckDB dialect) stating what each airline question returns.

Each statement reads views named after the tables and uses the default parameters. Tests
run them in DuckDB and compare with the Spark jobs.
"""

_SEC = "(epoch_us({c}) // 1000000)"


def _secs(c: str) -> str:
    return _SEC.format(c=c)


LARGEST_BOOKING_SQL = """
SELECT max(n) AS max_tickets FROM (SELECT book_ref, count(*) AS n FROM tickets GROUP BY book_ref)
"""

ABOVE_AVERAGE_BOOKINGS_SQL = """
SELECT count(*) AS above_average
FROM (SELECT book_ref, count(*) AS n FROM tickets GROUP BY book_ref) c
WHERE c.n * (SELECT count(*) FROM bookings) > (SELECT count(*) FROM tickets)
"""

REPEATED_PARTIES_SQL = """
WITH c AS (SELECT book_ref, count(*) AS n FROM tickets GROUP BY book_ref),
big AS (SELECT book_ref FROM c WHERE n = (SELECT max(n) FROM c)),
p AS (SELECT book_ref, list_sort(list(passenger_id)) AS party FROM tickets
      WHERE book_ref IN (SELECT book_ref FROM big) GROUP BY book_ref)
SELECT count(*) AS repeated_parties FROM (SELECT party FROM p GROUP BY party HAVING count(*) >= 2)
"""

PARTY_MEMBERS_SQL = """
SELECT ticket_no, book_ref, passenger_id, passenger_name, contact_data,
       concat_ws('|', book_ref, passenger_id, passenger_name, contact_data) AS line
FROM tickets
WHERE book_ref IN (SELECT book_ref FROM tickets GROUP BY book_ref HAVING count(*) = 3)
"""

_MAX_SEGMENTS = """
SELECT * FROM (
  SELECT max(n) AS max_segments FROM (
    SELECT {keys}, count(*) AS n FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no
    GROUP BY {keys}))
WHERE max_segments IS NOT NULL
"""

MAX_SEGMENTS_BOOKING_SQL = _MAX_SEGMENTS.format(keys="t.book_ref")
MAX_SEGMENTS_BOOKING_PASSENGER_SQL = _MAX_SEGMENTS.format(keys="t.book_ref, t.passenger_id")
MAX_SEGMENTS_PASSENGER_SQL = _MAX_SEGMENTS.format(keys="t.passenger_id")

LOWEST_SPENDERS_SQL = """
WITH r AS (
  SELECT t.passenger_id, t.passenger_name, t.contact_data, tf.amount
  FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no
  JOIN flights f ON f.flight_id = tf.flight_id
  WHERE f.status <> 'Cancelled'),
m AS (SELECT min(s) AS m FROM (SELECT passenger_id, sum(amount) AS s FROM r GROUP BY passenger_id)),
g AS (SELECT passenger_id, passenger_name, contact_data, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
      FROM r GROUP BY passenger_id, passenger_name, contact_data)
SELECT g.passenger_id, g.passenger_name, g.contact_data, g.total_amount,
       concat_ws('|', g.passenger_id, g.passenger_name, g.contact_data, CAST(g.total_amount AS VARCHAR)) AS line
FROM g JOIN m ON g.total_amount = m.m
"""

LONGEST_FLYERS_SQL = f"""
WITH r AS (
  SELECT t.passenger_id, t.passenger_name, t.contact_data,
         {_secs('f.actual_arrival')} - {_secs('f.actual_departure')} AS d
  FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no
  JOIN flights f ON f.flight_id = tf.flight_id
  WHERE f.status = 'Arrived'),
mx AS (SELECT max(s) AS m FROM (SELECT passenger_id, sum(d) AS s FROM r GROUP BY passenger_id)),
g AS (SELECT passenger_id, passenger_name, contact_data, CAST(sum(d) AS BIGINT) AS total_seconds
      FROM r GROUP BY passenger_id, passenger_name, contact_data)
SELECT g.passenger_id, g.passenger_name, g.contact_data, g.total_seconds,
       concat_ws('|', g.passenger_id, g.passenger_name, g.contact_data,
                 printf('%02d:%02d:%02d', g.total_seconds // 3600, (g.total_seconds % 3600) // 60,
                        g.total_seconds % 60)) AS line
FROM g JOIN mx ON g.total_seconds = mx.m
"""

MULTI_AIRPORT_CITIES_SQL = """
SELECT city, count(*) AS airports FROM airports GROUP BY city HAVING count(*) > 1
"""

# Undirected city links, both directions, self-links included.
CITY_LINKS_CTE = """
p AS (SELECT DISTINCT a.city AS c1, b.city AS c2 FROM flights f
      JOIN airports a ON a.airport_code = f.departure_airport
      JOIN airports b ON b.airport_code = f.arrival_airport),
l AS (SELECT c1 AS city, c2 AS other FROM p UNION SELECT c2, c1 FROM p)
"""

LEAST_CONNECTED_CITIES_SQL = f"""
WITH {CITY_LINKS_CTE},
d AS (SELECT city, count(*) AS linked_cities FROM l GROUP BY city)
SELECT city, linked_cities FROM d WHERE linked_cities = (SELECT min(linked_cities) FROM d)
"""

UNLINKED_CITY_PAIRS_SQL = f"""
WITH {CITY_LINKS_CTE},
c AS (SELECT DISTINCT city FROM airports)
SELECT a.city AS city1, b.city AS city2, a.city || '|' || b.city AS line
FROM c a JOIN c b ON a.city < b.city
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.city = a.city AND l.other = b.city)
"""

CITIES_WITHOUT_DIRECT_LINK_SQL = f"""
WITH {CITY_LINKS_CTE}
SELECT DISTINCT city FROM airports
WHERE city <> 'Rielven'
  AND EXISTS (SELECT 1 FROM airports WHERE city = 'Rielven')
  AND city NOT IN (SELECT other FROM l WHERE city = 'Rielven')
"""

MOST_FLOWN_MODEL_SQL = """
SELECT ac.model, count(*) AS flights FROM flights f JOIN aircrafts ac ON ac.aircraft_code = f.aircraft_code
WHERE f.status = 'Arrived' GROUP BY ac.model ORDER BY flights DESC, ac.model LIMIT 1
"""

MOST_PASSENGERS_MODEL_SQL = """
SELECT ac.model, count(*) AS segments FROM ticket_flights tf
JOIN flights f ON f.flight_id = tf.flight_id JOIN aircrafts ac ON ac.aircraft_code = f.aircraft_code
WHERE f.status = 'Arrived' GROUP BY ac.model ORDER BY segments DESC, ac.model LIMIT 1
"""

NET_OVERRUN_MINUTES_SQL = f"""
SELECT CAST(trunc(sum(abs({_secs('actual_arrival')} - {_secs('actual_departure')})
                      - ({_secs('scheduled_arrival')} - {_secs('scheduled_departure')})) / 60) AS BIGINT)
       AS overrun_minutes
FROM flights WHERE status = 'Arrived' AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
"""

DESTINATIONS_ON_DAY_SQL = """
SELECT DISTINCT b.city FROM flights f
JOIN airports a ON a.airport_code = f.departure_airport
JOIN airports b ON b.airport_code = f.arrival_airport
WHERE f.status = 'Arrived' AND a.city = 'Rielven'
  AND f.actual_departure >= TIMESTAMPTZ '2026-03-13 00:00:00+00'
  AND f.actual_departure < TIMESTAMPTZ '2026-03-14 00:00:00+00'
"""

TOP_REVENUE_FLIGHT_SQL = """
SELECT flight_id, revenue FROM (
  SELECT f.flight_id, CAST(sum(tf.amount) AS DECIMAL(20,2)) AS revenue
  FROM flights f JOIN ticket_flights tf ON tf.flight_id = f.flight_id
  WHERE f.status = 'Arrived' GROUP BY f.flight_id)
WHERE revenue IS NOT NULL ORDER BY revenue DESC, flight_id LIMIT 1
"""

QUIETEST_DAY_SQL = """
SELECT CAST(timezone('UTC', actual_departure) AS DATE) AS day, count(*) AS departures
FROM flights WHERE status <> 'Cancelled' AND actual_departure IS NOT NULL
GROUP BY 1 ORDER BY departures, day LIMIT 1
"""

DAILY_DEPARTURES_SQL = """
SELECT count(*) AS departures, CAST(count(*) // 30 AS BIGINT) AS per_day FROM flights f
WHERE f.status <> 'Cancelled'
  AND f.departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Rielven')
  AND f.actual_departure >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND f.actual_departure < TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""

LONG_HAUL_CITIES_SQL = f"""
SELECT city, mean_seconds FROM (
  SELECT a.city, CAST(sum({_secs('f.actual_arrival')} - {_secs('f.actual_departure')}) AS DOUBLE)
                 / count(*) AS mean_seconds
  FROM flights f JOIN airports a ON a.airport_code = f.departure_airport
  WHERE f.status = 'Arrived' GROUP BY a.city)
WHERE mean_seconds > 10800 ORDER BY mean_seconds DESC, city LIMIT 5
"""

# Question id, its statement and the column rendered as the answer text.
ANSWER_PARTS = [
    (1, LARGEST_BOOKING_SQL, "max_tickets"),
    (2, ABOVE_AVERAGE_BOOKINGS_SQL, "above_average"),
    (3, REPEATED_PARTIES_SQL, "repeated_parties"),
    (4, PARTY_MEMBERS_SQL, "line"),
    (5, MAX_SEGMENTS_BOOKING_SQL, "max_segments"),
    (6, MAX_SEGMENTS_BOOKING_PASSENGER_SQL, "max_segments"),
    (7, MAX_SEGMENTS_PASSENGER_SQL, "max_segments"),
    (8, LOWEST_SPENDERS_SQL, "line"),
    (9, LONGEST_FLYERS_SQL, "line"),
    (10, MULTI_AIRPORT_CITIES_SQL, "city"),
    (11, LEAST_CONNECTED_CITIES_SQL, "city"),
    (12, UNLINKED_CITY_PAIRS_SQL, "line"),
    (13, CITIES_WITHOUT_DIRECT_LINK_SQL, "city"),
    (14, MOST_FLOWN_MODEL_SQL, "model"),
    (15, MOST_PASSENGERS_MODEL_SQL, "model"),
    (16, NET_OVERRUN_MINUTES_SQL, "overrun_minutes"),
    (17, DESTINATIONS_ON_DAY_SQL, "city"),
    (18, TOP_REVENUE_FLIGHT_SQL, "flight_id"),
    (19, QUIETEST_DAY_SQL, "day"),
    (20, DAILY_DEPARTURES_SQL, "per_day"),
    (21, LONG_HAUL_CITIES_SQL, "city"),
]

ANSWER_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS id, CAST({col} AS VARCHAR) AS response FROM ({sql.strip()}) q{i}"
    for i, sql, col in ANSWER_PARTS
)
