"""Filtering web captures by dated domain lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatula.operators.skew import hot_keys, split_hot_join

HOST = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)"


def host(url: Column) -> Column:
    """The host of an absolute URL in lower case, without a final dot; null if there is none."""
    found = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    return F.when(found != "", found)


def validity(entries: DataFrame) -> DataFrame:
    """From dated changes to intervals: rows (domain, since, until) during which a domain is listed.

    `entries` has domain, changed_at and listed (true: put on the list, false: taken
    off).  A change holds until the domain's next one; the last has no end.  If changes
    of one domain fall together, putting it on the list wins.  Rows with a null are void.
    """
    changes = entries.dropna(subset=["domain", "changed_at", "listed"]).groupBy(F.lower("domain").alias("domain"), "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return changes.withColumn("until", until).where("listed").select("domain", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Say for every capture whether its host or a parent domain was listed when it was fetched.

    `captures` has page_id, url and fetched_at.  Returns one row per row: page_id, host,
    fetched_at, blocked, and listed_domain, the longest domain that was listed.  A
    capture at the moment of a change sees the new state.  Without a host or a fetch
    time nothing is blocked.

    Each host is looked up with all its parents by equality on the domain, and the
    interval is a condition of that join, so at most one row per domain comes out.
    Captures of one host at one time are judged once.  Parents that very many hosts share,
    such as `com`, are looked up in several tasks.
    """
    rows = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = rows.dropna(subset=["host", "fetched_at"]).select("host", "fetched_at").distinct().select("host", "fetched_at", F.explode(parents).alias("domain"))
    hot = hot_keys(asked.groupBy("domain").agg(F.count("*").alias("rows")), "domain", "rows")
    listed = (
        split_hot_join(asked, validity(entries), "domain", "inner", hot)
        .where((F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
        .groupBy("host", "fetched_at")
        .agg(F.max_by("domain", F.length("domain")).alias("listed_domain"))
    )
    return rows.join(listed, ["host", "fetched_at"], "left").select("page_id", "host", "fetched_at", F.col("listed_domain").isNotNull().alias("blocked"), "listed_domain")
