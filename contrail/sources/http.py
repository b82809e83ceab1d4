"""Fetching JSON bodies over HTTP on the executors, with timeouts and bounded retries.

The requests are a DataFrame of ``(endpoint, inn, url)``; ``mapInPandas`` hands each task
a batch of them, so the fetches spread over the cluster instead of running one at a time
on the driver. Secrets (an API key) are added to the URL inside the task only, so they are
never stored with the responses or shown in error texts.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "endpoint string, inn string, url string, requested_at timestamp, http_status int, "
    "body string, attempts int, error string"
)
RETRY_STATUSES = {429, 500, 502, 503, 504}

#: Sends a GET request for a URL, given a timeout in seconds; returns the status and the body.
Transport = Callable[[str, float], tuple[int, bytes]]


def open_url(url: str, timeout: float) -> tuple[int, bytes]:
    """Fetch a URL; an error status is returned like any other, a lost connection raises."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


def fetch_one(
    url: str, send: Transport = open_url, timeout: float = 10.0, retries: int = 3, backoff: float = 0.5
) -> tuple[int | None, str | None, int, str | None]:
    """Status, body, number of attempts and error of one request.

    Overload, server errors, timeouts and lost connections are tried again, after twice the wait
    each time. Other statuses, malformed URLs and bodies that aren't UTF-8 are final.
    """
    for attempt in range(1, retries + 2):
        status, body = None, None
        try:
            status, raw = send(url, timeout)
            error = None if status == 200 else f"HTTP {status}"
            body = raw.decode("utf-8") or None
            again = status in RETRY_STATUSES
        except ValueError as problem:
            error, again = type(problem).__name__, status in RETRY_STATUSES
        except (OSError, HTTPException) as problem:
            error, again = type(problem).__name__, True
        if not again or attempt > retries:
            break
        time.sleep(backoff * 2 ** (attempt - 1))
    return status, body, attempt, error


def request_table(inns: DataFrame, endpoints: list[str], url_template: str) -> DataFrame:
    """One request per (endpoint, inn); ``url_template`` uses ``{endpoint}`` and ``{inn}``."""
    ep = F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint")
    pieces = url_template.replace("{endpoint}", "\x00endpoint\x00").replace("{inn}", "\x00inn\x00").split("\x00")
    parts = [F.col(p) if p in ("endpoint", "inn") else F.lit(p) for p in pieces if p != ""]
    return inns.select("inn").distinct().select(ep, "inn").withColumn("url", F.concat(*parts))


def fetch_responses(
    requests: DataFrame,
    secret: Mapping[str, str] | None = None,
    timeout: float = 10.0,
    retries: int = 3,
    backoff: float = 0.5,
    tasks: int | None = None,
    send: Transport = open_url,
) -> DataFrame:
    """Fetch every request's URL on the executors; one response row per request.

    Requests are dealt out to ``tasks`` tasks (default: the cluster's cores), which bounds the
    number of calls made at once. A request that fails, whatever the reason, has its ``error``
    set. ``send`` makes the calls and can be exchanged, for another client or for tests. The
    result is lazy and every action fetches again, so write it once and read that.
    """
    added = urllib.parse.urlencode(dict(secret or {}))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for endpoint, inn, url in zip(batch["endpoint"], batch["inn"], batch["url"], strict=True):
                at = dt.datetime.now(dt.timezone.utc)
                full = url + ("&" if "?" in url else "?") + added if added else url
                rows.append((endpoint, inn, url, at, *fetch_one(full, send, timeout, retries, backoff)))
            out = pd.DataFrame(
                rows, columns=["endpoint", "inn", "url", "requested_at", "http_status", "body", "attempts", "error"]
            )
            out["http_status"] = out["http_status"].astype("Int32")
            out["attempts"] = out["attempts"].astype("int32")
            yield out

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select("endpoint", "inn", "url").repartition(tasks)
    return spread.mapInPandas(fetch, RESPONSE_SCHEMA)
