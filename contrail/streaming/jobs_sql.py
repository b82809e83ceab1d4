"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

After a stream has read a whole table its result equals these batch statements.
"""

FLIGHT_STATUS_COUNTS_SQL = "SELECT status, count(*) AS flights FROM flights GROUP BY status"

SEGMENT_REVENUE_BY_FLIGHT_SQL = """
SELECT flight_id, count(*) AS segments, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM ticket_flights GROUP BY flight_id
"""

DEPARTURES_PER_HOUR_SQL = """
SELECT departure_airport, w AS window_start, w + INTERVAL 1 HOUR AS window_end, count(*) AS departures
FROM (SELECT departure_airport, date_trunc('hour', timezone('UTC', actual_departure)) AS w FROM flights
      WHERE status <> 'Cancelled' AND actual_departure IS NOT NULL)
GROUP BY departure_airport, w
"""

LATEST_API_RESPONSES_SQL = """
SELECT request_id, endpoint, inn, requested_at, http_status, body FROM api_responses
QUALIFY row_number() OVER (PARTITION BY endpoint, inn ORDER BY requested_at DESC, request_id DESC) = 1
"""

CANCELLATION_ALERTS_SQL = """
WITH c AS (SELECT departure_airport, status = 'Cancelled' AS off,
                  time_bucket(INTERVAL 15 MINUTE, timezone('UTC', scheduled_departure)) - k * INTERVAL 15 MINUTE AS w
           FROM flights, range(4) AS r(k) WHERE status IN ('Cancelled', 'Arrived', 'Departed')),
n AS (SELECT departure_airport, w, count(*) FILTER (WHERE off) AS cancelled, count(*) FILTER (WHERE NOT off) AS operated
      FROM c GROUP BY departure_airport, w)
SELECT departure_airport, w AS window_start, w + INTERVAL 1 HOUR AS window_end, cancelled, operated,
       cancelled / (cancelled + operated) AS rate, cancelled / (cancelled + operated) > 0.25 AS alert FROM n
"""
