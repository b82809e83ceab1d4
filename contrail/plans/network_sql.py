"""Reference SQL (DuckDB dialect) for the city graph jobs with a fixed answer."""

from contrail.plans.airline_sql import CITY_LINKS_CTE

CITY_LINK_DEGREES_SQL = f"""
WITH {CITY_LINKS_CTE},
c AS (SELECT DISTINCT city FROM airports),
d AS (SELECT city, count(*) AS linked_cities FROM l GROUP BY city),
t AS (SELECT city, count(*) AS flights FROM (
        SELECT f.flight_id, a.city FROM flights f JOIN airports a ON a.airport_code = f.departure_airport
          JOIN airports b ON b.airport_code = f.arrival_airport
        UNION
        SELECT f.flight_id, b.city FROM flights f JOIN airports a ON a.airport_code = f.departure_airport
          JOIN airports b ON b.airport_code = f.arrival_airport)
      GROUP BY city)
SELECT c.city, CAST(coalesce(d.linked_cities, 0) AS BIGINT) AS linked_cities,
       CAST(coalesce(t.flights, 0) AS BIGINT) AS flights
FROM c LEFT JOIN d ON d.city = c.city LEFT JOIN t ON t.city = c.city
"""

ROUTE_TWO_HOP_PAIRS_SQL = f"""
WITH {CITY_LINKS_CTE},
n AS (SELECT DISTINCT city, other FROM l WHERE city <> other)
SELECT x.city AS city1, y.city AS city2, count(DISTINCT x.other) AS via
FROM n x JOIN n y ON x.other = y.other AND x.city < y.city
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.city = x.city AND l.other = y.city)
GROUP BY x.city, y.city
"""
