"""Reference SQL (DuckDB dialect) for the registry and API jobs with a fixed answer."""

_LATEST_RECORDS = """
SELECT * FROM company_records
QUALIFY row_number() OVER (PARTITION BY inn ORDER BY data_obnovleniya DESC, id DESC) = 1
"""

# Newest status-200 response per (endpoint, inn) whose body is a JSON array.
LATEST_VALID_RESPONSES_SQL = """
SELECT * FROM api_responses
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY endpoint, inn ORDER BY requested_at DESC, request_id DESC) = 1
"""


def _fold(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


LATEST_COMPANY_RECORDS_SQL = _LATEST_RECORDS

COMPANY_ACTIVITY_SUMMARY_SQL = f"""
SELECT region, osnovnoy_okved AS main_activity, count(*) AS companies,
       count(*) FILTER (WHERE {_fold('status')} = 'действующее') AS active,
       CAST(sum(chislennost_sotrudnikov) AS BIGINT) AS employees,
       CAST(sum(ustavnyy_kapital) AS DECIMAL(28,2)) AS capital
FROM ({_LATEST_RECORDS}) GROUP BY region, osnovnoy_okved
"""

VALIDATE_COMPANY_EXTRACT_SQL = f"""
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE
    WHEN NOT coalesce(regexp_full_match(inn, '[0-9]{{10}}'), false) THEN 'V1'
    WHEN NOT coalesce(regexp_full_match(ogrn, '[0-9]{{13}}'), false) THEN 'V2'
    WHEN NOT coalesce(data_registratsii <= CAST(timezone('UTC', data_obnovleniya) AS DATE), false) THEN 'V3'
    WHEN NOT (ustavnyy_kapital IS NULL OR ustavnyy_kapital >= 0) THEN 'V4'
    WHEN NOT (chislennost_sotrudnikov IS NULL OR chislennost_sotrudnikov >= 0) THEN 'V5'
    WHEN NOT coalesce({_fold('status')} IN ('действующее', 'ликвидировано', 'в процессе ликвидации'), false)
      THEN 'V6'
  END AS reason FROM company_records)
"""

PARSE_API_BODIES_SQL = """
WITH ok AS (SELECT request_id, endpoint, inn, body FROM api_responses
            WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT request_id, endpoint, inn, p AS position, json_extract(body, '$[' || p || ']') AS el
      FROM ok, range(CAST(json_array_length(body) AS BIGINT)) r(p))
SELECT request_id, endpoint, inn, CAST(position AS INTEGER) AS position,
       json_extract_string(el, '$.inn') AS entity_inn, json_extract_string(el, '$.ogrn') AS ogrn,
       json_extract_string(el, '$.href') AS href
FROM e WHERE json_type(el) = 'OBJECT'
"""

AFFILIATE_LINKS_SQL = f"""
WITH v AS ({LATEST_VALID_RESPONSES_SQL}),
l AS (SELECT body FROM v WHERE endpoint = 'links'),
e AS (SELECT unnest(from_json(body, '[{{"inn":"VARCHAR","affiliates":[{{"inn":"VARCHAR","share":"DOUBLE"}}]}}]'))
             AS ent FROM l),
a AS (SELECT ent.inn AS inn, unnest(ent.affiliates) AS af FROM e)
SELECT inn, af.inn AS affiliate_inn, af.share AS share FROM a
"""

API_RETRY_LIST_SQL = """
WITH n AS (SELECT *, count(*) OVER (PARTITION BY endpoint, inn) AS attempts FROM api_responses
           QUALIFY row_number() OVER (PARTITION BY endpoint, inn ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT endpoint, inn, request_id, requested_at, http_status, attempts FROM n
WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
"""

COMPANY_API_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT inn FROM company_records),
ep AS (SELECT unnest(['registry', 'contacts', 'finance', 'licenses', 'links']) AS endpoint),
r AS (SELECT endpoint, inn,
             max(CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                       AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 1 ELSE 0 END) AS ok
      FROM api_responses WHERE inn IN (SELECT inn FROM c) GROUP BY endpoint, inn),
s AS (SELECT endpoint, count(*) AS requested, sum(ok) AS succeeded FROM r GROUP BY endpoint)
SELECT ep.endpoint, (SELECT count(*) FROM c) AS companies,
       CAST(coalesce(s.requested, 0) AS BIGINT) AS requested, CAST(coalesce(s.succeeded, 0) AS BIGINT) AS succeeded,
       CAST(coalesce(s.requested, 0) - coalesce(s.succeeded, 0) AS BIGINT) AS failed_only,
       CAST((SELECT count(*) FROM c) - coalesce(s.requested, 0) AS BIGINT) AS never
FROM ep LEFT JOIN s ON s.endpoint = ep.endpoint
"""

REGISTRY_API_MISMATCHES_SQL = f"""
WITH rec AS ({_LATEST_RECORDS}),
v AS ({LATEST_VALID_RESPONSES_SQL}),
api AS (SELECT inn, json_extract_string(body, '$[0].info.name.short') AS api_short_name,
               json_extract_string(body, '$[0].info.status.text') AS api_status,
               json_extract_string(body, '$[0].ogrn') AS api_ogrn
        FROM v WHERE endpoint = 'registry')
SELECT rec.inn, rec.kratkoe_naimenovanie AS record_short_name, api.api_short_name,
       rec.status AS record_status, api.api_status, rec.ogrn AS record_ogrn, api.api_ogrn
FROM rec JOIN api ON api.inn = rec.inn
WHERE {_fold('rec.kratkoe_naimenovanie')} IS DISTINCT FROM {_fold('api.api_short_name')}
   OR {_fold('rec.status')} IS DISTINCT FROM {_fold('api.api_status')}
   OR rec.ogrn IS DISTINCT FROM api.api_ogrn
"""
