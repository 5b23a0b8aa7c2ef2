"""Allow and block rules for web addresses, applied by a sorted sweep.

A host read from its last label to its first (`www.example.org` becomes
`org.example.www.`) puts all subdomains of a host into one interval of keys, so
a rule holds from the start of its interval to its end, and intervals nest.
Sorting addresses and interval bounds together and sweeping over them keeps the
stack of rules that are active at each address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.working import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

#: Rules as (verdict, host, path).
EXAMPLE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_STACK = "array<struct<size: int, verdict: string, host: string, path: string>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules as rows with verdict, host and path."""
    entries = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*entries)))


def host_of(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to the next `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels from last to first, each closed by a dot; subdomains of a host start with its key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def interval_end(key: Column) -> Column:
    """First key after all subdomains: `/` follows `.` in byte order."""
    return F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """The sweep's events (key, stack): each rule host's interval begins and ends there.

    `rules` has verdict, host and path.  The stack lists every rule of the host
    and its parent domains, the longest (host and path) first; of equally long
    rules, `block` comes first.
    """
    owned = rules.where("verdict is not null and host is not null and path is not null").distinct()
    entry = F.struct(
        (-F.length("host") - F.length("path")).alias("size"), (F.col("verdict") == ALLOW).alias("late"), "verdict", "host", "path"
    )
    hosts = owned.select(F.col("host").alias("inner")).distinct()
    labels = F.split("inner", r"\.", -1)
    parents = hosts.select(
        "inner", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("host")
    )
    active = parents.join(owned, "host").select("inner", F.col("host") == F.col("inner"), entry.alias("rule")).toDF("inner", "own", "rule")
    trimmed = lambda stack: F.transform(F.array_sort(stack), lambda r: F.struct((-r["size"]).alias("size"), r["verdict"].alias("verdict"), r["host"].alias("host"), r["path"].alias("path"))).cast(_STACK)
    stacks = active.groupBy("inner").agg(
        trimmed(F.collect_list("rule")).alias("inside"), trimmed(F.collect_list(F.when(~F.col("own"), F.col("rule")))).alias("outside")
    )
    key = host_key(F.col("inner"))
    return stacks.select(key.alias("key"), F.col("inside").alias("stack")).union(stacks.select(interval_end(key), "outside"))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Adds judged_host, judged_path, rule and verdict to `pages`.

    A rule fits its host and all subdomains when the address's path starts with
    the rule's; the longest fitting rule decides.  An address without a fitting
    rule, null or malformed included, has a null rule and the verdict
    `otherwise`.  Every row of `pages` is kept, repeated ones too.

    Pages are dealt at random over as many sweeps as there are shuffle
    partitions, so a host with most of the rows is spread evenly; each sweep
    also gets the bounds of all rules.
    """
    sweeps = shuffle_partitions(pages.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns])
    address = F.col(f"`{url}`")
    asked = pages.select(row.alias("page"), host_of(address).alias("host"), path_of(address).alias("path")).select(
        "page", "host", "path", host_key(F.col("host")).alias("key"), F.lit(None).cast(_STACK).alias("stack"),
        F.floor(F.rand(7) * sweeps).cast("int").alias("sweep"),
    )
    events = rule_stacks(rules).select(
        F.lit(None).cast(asked.schema["page"].dataType).alias("page"), F.lit("").alias("host"), F.lit("").alias("path"), "key", "stack",
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"),
    )
    order = Window.partitionBy("sweep").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = asked.unionByName(events).withColumn("active", F.last("stack", ignorenulls=True).over(order)).where("stack is null")
    best = F.get(F.filter("active", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    found = swept.select("page", "host", "path", best.alias("best"))
    return found.select(
        "page.*",
        F.col("host").alias("judged_host"),
        F.col("path").alias("judged_path"),
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
