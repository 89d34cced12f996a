"""Evaluate page captures against dated URL lists as they stood at fetch time.

List entries are added and removed over time.  Each addition opens a validity
interval that the entry's next event closes, and a capture is judged by the
intervals that hold its fetch time.  Most URLs share a few keys, such as their
top-level domain: those that no list holds never reach the join, and the
others are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A key is hot if it is more than one in this many of all keys looked up, so there are fewer hot keys than this.
HOT_KEYS = 1000
#: Parts that a hot key's captures are dealt over; its few list entries are repeated for each.
PARTS = 64


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn (pattern, category, action, at) events into rows of valid_from and valid_to.

    ``action`` is ``add`` or ``remove``.  An entry is valid from its addition
    until its next removal; repeated additions in between change nothing, and
    of events at one moment the removal comes first.  An entry never removed has no
    valid_to.  Events without pattern, action or time are ignored; a null
    category is a category of its own.
    """
    entry = Window.partitionBy("pattern", "category").orderBy("at", F.col("action").desc())
    return (events.select(F.lower("pattern").alias("pattern"), "category", "action", "at")
            .where(F.col("pattern").isNotNull() & F.col("at").isNotNull() & F.col("action").isin("add", "remove"))
            .withColumn("_last", F.lag("action").over(entry))
            .where(F.col("_last").isNull() | (F.col("_last") != F.col("action")))
            .withColumn("valid_to", F.lead("at").over(entry))
            .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at"))))
            .select("pattern", "category", F.col("at").alias("valid_from"), "valid_to"))


def url_host(url: Column) -> Column:
    """The host in lower case, without user and port; empty for a malformed URL."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def url_keys(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, and the host with each leading path.

    ``http://a.b.com/x/y`` gives ``a.b.com``, ``b.com``, ``com``, ``a.b.com/x`` and ``a.b.com/x/y``.
    """
    host = url_host(url)
    path = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    folders = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, folders)))


def spread_hot_keys(asked: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both sides of the join on (_key, pattern) a ``_part`` that splits hot keys.

    Captures (url, fetched_at, _key) lose the hot keys that no entry of the
    lists holds; every other row stays.
    """
    counts = asked.groupBy("_key").agg(F.count("*").alias("_n"))
    hot = (counts.crossJoin(F.broadcast(counts.agg(F.sum("_n").alias("_all")))).where(F.col("_n") * HOT_KEYS > F.col("_all"))
           .join(listed.select("pattern").distinct(), F.col("_key") == F.col("pattern"), "left")
           .select(F.col("_key").alias("_hot"), F.col("pattern").isNotNull().alias("_held")))
    part = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(PARTS)).cast("int")
    parts = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return (asked.join(F.broadcast(hot), F.col("_key") == F.col("_hot"), "left").where("_hot IS NULL OR _held")
            .select("url", "fetched_at", "_key", F.when(F.col("_hot").isNotNull(), part).otherwise(0).alias("_part")),
            listed.join(F.broadcast(hot), F.col("pattern") == F.col("_hot"), "left")
            .select(*listed.columns, F.explode(parts).alias("_of")))


def judge_captures(captures: DataFrame, events: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Return each capture's id, url and fetch time with ``blocked`` and its sorted ``categories``.

    Each covering pattern is looked up as of the fetch time: valid_from counts
    as inside the interval, valid_to as outside.  Hits are gathered per distinct
    (url, time), so a page captured by many rows is judged once.  A null or
    malformed URL, or a null time, matches nothing and is not blocked.
    """
    wanted = captures.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    asked = (wanted.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct()
             .select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("_key")))
    asked, listed = spread_hot_keys(asked, validity_intervals(events))
    hits = (asked.join(listed, (F.col("_key") == F.col("pattern")) & (F.col("_part") == F.col("_of"))
                       & (F.col("fetched_at") >= F.col("valid_from"))
                       & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
            .groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"))
            .agg(F.sort_array(F.collect_set(F.coalesce("category", F.lit("unlabelled")))).alias("categories")))
    return (wanted.join(hits, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
            .select(id_col, "url", "fetched_at", F.col("categories").isNotNull().alias("blocked"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))
