"""URL filtering against dated block and allow lists, as of each capture's time.

A list entry names a host (and everything below it) or a host with a path prefix, and
says from when on it is blocked, allowed or no longer listed.  The entries of one target
become intervals, each valid until the next.  A capture is looked up under every target
that can cover it (its host, the host's parents, each with its leading path folders), and
the interval that holds its fetch time applies.  The most specific target decides; at one
moment a later entry overrules an earlier one, and of equals ``block`` wins.

Captures without a usable URL or fetch time, and those no active entry covers, have a
null decision.  Entries without a target or date are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host without port or leading ``www.``, and the path without query."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)", 1)
    return F.regexp_replace(host, r"^www\.|\.$", ""), path


def depth_of(entries: DataFrame) -> int:
    """The most path folders that an entry names."""
    return entries.agg(F.max(F.size(F.split("target", "/")) - 1)).first()[0] or 0


def targets(url: Column, most: int) -> Column:
    """Every target that can cover a URL, the most specific one first; entries name up to
    ``most`` path folders."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(path, "/"), lambda f: f != "")
    hosts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    depth = F.sequence(F.least(F.size(folders), F.lit(most)), F.lit(0), F.lit(-1))
    return F.when(host != "", F.flatten(F.transform(hosts, lambda h: F.transform(
        depth, lambda d: F.concat_ws("/", h, F.when(d > 0, F.array_join(F.slice(folders, F.lit(1), d), "/")))))))


def intervals(entries: DataFrame) -> DataFrame:
    """(target, action, since, until) from (target, action, since): what held when."""
    one = (entries.where("target is not null and since is not null").groupBy("target", "since")
           .agg(F.max(F.struct((F.col("action") == "block").alias("b"), "action"))["action"].alias("action")))
    until = F.lead("since").over(Window.partitionBy("target").orderBy("since"))
    return one.withColumn("until", until).where("action in ('block', 'allow')")


def decide(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at and more) with action, target and since of
    the entry that decides.

    Captures are joined by target, so a host with very many of them is only a large join
    partition, which Spark splits; their own columns stay out of that join.
    """
    most = depth_of(entries)
    captures = captures.withColumn("_row", F.xxhash64("page_id", "url", F.col("fetched_at").cast("string")))
    keyed = (captures.where("fetched_at is not null").select("_row", "fetched_at", F.posexplode(targets(F.col("url"), most)).alias("rank", "target")))
    active = (keyed.join(intervals(entries), "target")
              .where("since <= fetched_at and (until is null or fetched_at < until)"))
    first = active.groupBy("_row").agg(F.min(F.struct("rank", "action", "target", "since")).alias("_first"))
    return (captures.join(first, "_row", "left")
            .select(*[c for c in captures.columns if c != "_row"], "_first.action", "_first.target", "_first.since"))
