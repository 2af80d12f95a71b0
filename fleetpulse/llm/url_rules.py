"""Judge urls by nested host and path rules with a sorted sweep.

A url's key is its host, reversed label by label, and its path:
``com.example/de/1``. A rule then covers an interval of keys, all those that
start with its own key. To make a rule hold for subdomains too, a url enters
the sweep once for each parent domain that could have rules. Sweeping in key
order, a rule opens where its interval starts and closes where it ends; the
open rules form a stack, and its top is the longest rule that fits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The keys below one domain are dealt over this many sweeps, each with all of that domain's rules.
SWEEPS = 64


def url_host(url: str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """From after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path), "UTF-8")


def judge(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``rule`` and ``verdict`` to rows with ``host`` and ``path``.

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict``,
    ``allow`` or ``block``. A rule fits its host and all subdomains if the
    url's path starts with the rule's path. The longest rule wins, and among
    equally long ones ``block``. Urls without a fitting rule get ``otherwise``
    and a null rule. Equal urls are judged once; all rows come back, with all
    their columns.
    """
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict")).withColumn("rule", F.concat("host", "path")))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("n")).first()["n"] or 0
    open_rule = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    sweeps = F.explode(F.sequence(F.lit(0), F.lit(SWEEPS - 1)))
    start = _key(F.col("host"), F.col("path"))
    nothing = F.lit(None)
    events = rules.select("host", sweeps.alias("sweep"), start.alias("start"), open_rule.alias("opened"))
    # 0xFF ends no UTF-8 text, so a closing key stands behind every key that starts with the rule's.
    opens = events.select("host", "sweep", F.col("start").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("step"),
                          "opened", nothing.cast("string").alias("url_host"), nothing.cast("string").alias("url_path"))
    closes = events.select("host", "sweep", F.concat("start", F.lit(b"\xff")).alias("at"), F.lit(0).alias("kind"),
                           F.lit(-1).alias("step"), nothing.cast(opens.schema["opened"].dataType).alias("opened"),
                           nothing.cast("string").alias("url_host"), nothing.cast("string").alias("url_path"))
    depth = F.least(F.size(F.split("host", r"\.")), F.lit(max(1, deepest)))
    asked = (urls.select("host", "path").where("host <> ''").distinct()
             .select(F.explode(F.sequence(F.lit(1), depth)).alias("labels"), "host", "path")
             .select(F.expr("substring_index(host, '.', -labels)").alias("domain"), "host", "path")
             .select(F.col("domain").alias("host"),
                     F.pmod(F.xxhash64("host", "path"), F.lit(SWEEPS)).cast("int").alias("sweep"),
                     _key(F.col("domain"), F.col("path")).alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("step"),
                     nothing.cast(opens.schema["opened"].dataType).alias("opened"),
                     F.col("host").alias("url_host"), F.col("path").alias("url_path")))
    sweep = Window.partitionBy("host", "sweep").orderBy("at", "kind")
    level = (Window.partitionBy("host", "sweep", "open").orderBy("at", "kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The top of a stack of n open rules is the last rule that was opened as the n-th.
    swept = (opens.unionByName(closes).unionByName(asked)
             .withColumn("open", F.sum("step").over(sweep))
             .withColumn("top", F.last("opened", ignorenulls=True).over(level))
             .where("kind = 1 and open > 0"))
    found = (swept.groupBy(F.struct("url_host", "url_path").alias("url")).agg(F.max("top").alias("best"))
             .select(F.col("url.url_host").alias("_host"), F.col("url.url_path").alias("_path"), "best"))
    kept = [F.col(f"urls.`{name}`") for name in urls.columns if name not in ("rule", "verdict")]
    return (urls.alias("urls").join(found.alias("found"), F.expr("urls.host = found._host and urls.path = found._path"), "left")
            .select(*kept, F.col("found.best.rule").alias("rule"), F.coalesce("found.best.verdict", F.lit(otherwise)).alias("verdict")))
