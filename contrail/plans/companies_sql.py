"""Reference SQL (DuckDB dialect) for the jobs on company profiles and heads."""

from contrail.plans.registry_sql import LATEST_COMPANY_RECORDS_SQL, LATEST_VALID_RESPONSES_SQL

MULTI_COMPANY_HEADS_SQL = f"""
WITH e AS (SELECT unnest(from_json(body, '[{{"inn":"VARCHAR","heads":[{{"fio":"VARCHAR"}}]}}]')) AS ent
           FROM ({LATEST_VALID_RESPONSES_SQL}) WHERE endpoint = 'registry'),
h AS (SELECT ent.inn AS inn, unnest(ent.heads) AS head FROM e),
n AS (SELECT inn, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM (
        SELECT inn, rukovoditel AS name FROM ({LATEST_COMPANY_RECORDS_SQL}) UNION ALL SELECT inn, head.fio FROM h))
SELECT min(name) AS head, count(DISTINCT inn) AS companies, list_sort(list(DISTINCT inn)) AS inns
FROM n WHERE name <> '' AND inn IS NOT NULL GROUP BY lower(name) HAVING count(DISTINCT inn) > 1
"""

COMPANY_PROFILES_SQL = f"""
WITH r AS ({LATEST_COMPANY_RECORDS_SQL}), v AS ({LATEST_VALID_RESPONSES_SQL}),
c AS (SELECT unnest(from_json(body, '[{{"inn":"VARCHAR","phones":["VARCHAR"],"emails":["VARCHAR"]}}]')) AS e
      FROM v WHERE endpoint = 'contacts'),
p AS (SELECT inn, telefon AS x FROM r UNION SELECT e.inn, unnest(e.phones) FROM c),
m AS (SELECT inn, elektronnaya_pochta AS x FROM r UNION SELECT e.inn, unnest(e.emails) FROM c),
f AS (SELECT unnest(from_json(body, '[{{"inn":"VARCHAR","years":[{{"year":"BIGINT","revenue":"BIGINT"}}]}}]')) AS e
      FROM v WHERE endpoint = 'finance'),
y AS (SELECT e.inn AS inn, unnest(e.years) AS y FROM f),
l AS (SELECT unnest(from_json(body, '[{{"inn":"VARCHAR","licenses":[{{"number":"VARCHAR"}}]}}]')) AS e
      FROM v WHERE endpoint = 'licenses'),
n AS (SELECT e.inn AS inn, unnest(e.licenses) AS l FROM l)
SELECT inn, kratkoe_naimenovanie AS short_name, status, region,
       coalesce((SELECT list_sort(list(x)) FROM p WHERE p.inn = r.inn AND x IS NOT NULL), []) AS phones,
       coalesce((SELECT list_sort(list(x)) FROM m WHERE m.inn = r.inn AND x IS NOT NULL), []) AS emails,
       (SELECT max(y.year) FROM y WHERE y.inn = r.inn) AS last_year,
       (SELECT max(y.revenue) FROM y WHERE y.inn = r.inn
          AND y.year = (SELECT max(z.y.year) FROM y z WHERE z.inn = r.inn)) AS revenue,
       (SELECT count(DISTINCT l.number) FROM n WHERE n.inn = r.inn) AS licenses
FROM r
"""
