"""Allow and block rules for URLs, by a sort-merge range join on reversed host names.

``blog.example.com`` becomes the key ``com|example|blog|``.  In key order a host and
all of its subdomains lie next to each other, so the host of a rule is an interval,
and intervals nest or are apart.  URLs and the two ends of every interval are sorted
together; sweeping over them, the last end that was passed tells which rules are open.
Each end carries that stack, worked out beforehand from the rules alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occspark.llm.tables import read_table

#: (host and path, verdict): the rules of :func:`judge_pages`.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: URLs of one sweep, about; a larger table is dealt to more sweeps.
SWEEP_ROWS = 1_000_000
#: Sorts before every character of a host name, so that subdomains directly follow their host.
_MARK = "\u0001"
#: Sorts after them all.
_LAST = "\U0010FFFF"

_STACK = "array<struct<host:string, path:string, rule:string, verdict:string>>"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _MARK), F.lit(_MARK))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as written (``host/path``) with host, path and key."""
    table = spark.createDataFrame(rules, "rule string, verdict string")
    slash = F.instr("rule", "/")
    return (table.withColumn("host", lower_ascii(F.when(slash > 0, F.expr("left(rule, instr(rule, '/') - 1)")).otherwise(F.col("rule"))))
            .withColumn("path", F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit("")))
            .withColumn("key", host_key(F.col("host"))))


def _ends(rules: DataFrame) -> DataFrame:
    """Both ends of the interval of each rule host, with the rules that are open from there on."""
    entry = F.struct("host", "path", "rule", "verdict")
    own = rules.groupBy("key").agg(F.sort_array(F.collect_list(entry)).alias("own"))
    # The hosts that enclose a host are the beginnings of its key that end with a mark.
    above = (own.select("key", F.explode(F.expr(f"""
                 transform(sequence(1, size(split(key, '{_MARK}')) - 1),
                           n -> concat(array_join(slice(split(key, '{_MARK}'), 1, n), '{_MARK}'), '{_MARK}'))""")).alias("outer"))
             .join(own.select(F.col("key").alias("outer"), "own"), "outer"))
    gathered = above.groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("stack"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("rest"))
    return gathered.select(F.explode(F.array(
        F.struct(F.col("key").alias("at"), F.col("stack").cast(_STACK).alias("stack")),
        F.struct(F.concat("key", F.lit(_LAST)).alias("at"), F.col("rest").cast(_STACK).alias("stack")))).alias("end")).select("end.*")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls`` by its column ``url``.

    A rule fits its host and all subdomains if the path begins with the rule's path.
    The longest fitting rule decides (of equally long ones, the first in text order);
    without one, ``rule`` is null and the verdict ``default``.  A url that is null or
    has no ``://`` has an empty host and path, which no rule fits.

    Rows are dealt to sweeps in turn, so a host with a third of all rows is spread like
    any other; every sweep gets all ends of rules.
    """
    kept = urls.drop("host", "path", "rule", "verdict")
    if sweeps is None:
        sweeps = max(int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")), kept.count() // SWEEP_ROWS)
    row = F.struct(*kept.columns)
    asked = kept.select(row.alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    asked = asked.select((F.monotonically_increasing_id() % sweeps).cast("int").alias("sweep"), host_key(F.col("host")).alias("at"),
                         F.lit(1).alias("is_url"), "row", "host", "path", F.lit(None).cast(_STACK).alias("stack"))
    ends = (_ends(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
            .withColumn("is_url", F.lit(0)))
    passed = Window.partitionBy("sweep").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (asked.unionByName(ends, allowMissingColumns=True)
             .withColumn("open", F.last("stack", ignorenulls=True).over(passed))
             .where(F.col("is_url") == 1))
    fits = F.filter("open", lambda r: ((F.col("host") == r["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), r["host"])))
                    & F.startswith(F.col("path"), r["path"]))
    ranked = F.array_sort(F.transform(fits, lambda r: F.struct((-F.length(r["rule"])).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    best = F.get(ranked, F.lit(0))
    return (swept.withColumn("best", best)
            .select("row.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
