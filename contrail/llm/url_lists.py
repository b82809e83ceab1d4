"""URL filtering against dated lists: every capture is judged by the list of its own day.

List changes (an entry added or removed on a date) become validity intervals, and captures are
joined with the entries that were active when they were fetched. An entry names a whole URL or
a host, which covers its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry, category, valid_from, valid_to`` from changes ``entry, category, action, at``.

    ``action`` is ``add`` or ``remove``. Several changes of an entry at one instant count as
    one, a removal if any is. Repeated additions don't open a second interval. ``valid_to`` is
    exclusive, and NULL while the entry is still listed. Rows with a NULL in any of the four
    columns are ignored; host entries are compared in lower case.
    """
    known = changes.select(F.lower("entry").alias("entry"), "category", "action", "at").dropna()
    known = known.groupBy("entry", "category", "at").agg(F.min(F.col("action") == "add").alias("on"))
    w = Window.partitionBy("entry", "category").orderBy("at")
    turns = known.withColumn("was", F.coalesce(F.lag("on").over(w), F.lit(False))).filter(F.col("on") != F.col("was"))
    ends = turns.withColumn("valid_to", F.lead("at").over(w))
    return ends.filter("on").select("entry", "category", F.col("at").alias("valid_from"), "valid_to")


def host_of(url: Column | str) -> Column:
    """The host of a URL in lower case, without user, port or trailing dot."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1))
    return F.regexp_replace(host, r"\.$", "")


def lookup_keys(url: Column | str) -> Column:
    """The URL in lower case without its fragment, its host, and all parent domains of the host."""
    labels = F.split(host_of(url), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    page = F.lower(F.regexp_replace(url, "#.*$", ""))
    return F.array_distinct(F.concat(F.array(page), parents))


def active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """``page_id, entry, category`` for each entry active when a page was fetched.

    ``captures`` holds ``page_id, url, fetched_at``; a NULL url or time matches nothing. Only
    ids, times and keys are shuffled, and both sides of the join are keyed by entry, so
    adaptive execution can split a host that holds a large share of all captures.
    """
    keyed = captures.select("page_id", "fetched_at", F.explode(lookup_keys("url")).alias("entry")).filter("entry <> ''")
    live = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    listed = keyed.withColumnRenamed("entry", "key").join(intervals, (F.col("key") == F.col("entry")) & live)
    return listed.select("page_id", "entry", "category").distinct()


def filter_captures(captures: DataFrame, changes: DataFrame, blocked: list[str]) -> DataFrame:
    """Every capture with ``categories`` (sorted, empty if unlisted) and ``keep``.

    A capture stays unless an entry of a ``blocked`` category was active when it was fetched.
    """
    found = active_entries(captures, validity_intervals(changes))
    found = found.groupBy("page_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    judged = captures.join(found, "page_id", "left").withColumn("categories", F.coalesce("categories", F.array().cast("array<string>")))
    return judged.withColumn("keep", ~F.arrays_overlap("categories", F.array(*[F.lit(b) for b in blocked])))
