"""Taxon lists and the comparison of taxa seen before and after a cut year.

Event dates are text in many shapes ('1980', '1980-05', '1979/1981', ''), so
periods compare the text in binary order and never parse it: with the cut
'1980', '1980-01-01' is after, '' and '1979/1981' are before, and '1980'
and null are in neither period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occspark.functions.names import canonical_parts
from occspark.sinks.stage import stored
from occspark.sources.schemas import TAXON_DDL

# The taxon columns of the core, in table order, that make up one taxon row.
TAXON_COLUMNS = tuple(field.split()[0].strip("`") for field in TAXON_DDL.split(", "))

# First places of so many taxa at most are sent to all tasks; more are joined by a shuffle.
BROADCAST_TAXA = 2_000_000


def period_of(date_col: str, cut: str):
    """'before' / 'after' by binary text comparison with the cut, null otherwise."""
    d = F.col(date_col)
    return F.when(d < F.lit(cut), "before").when(d > F.lit(cut), "after")


def split_by_period(df: DataFrame, cut: str, kingdom: str, cls: str | None = None,
                    date_col: str = "eventDate") -> DataFrame:
    """Rows of one kingdom (and optionally one class) with ``period`` before or after the cut."""
    cond = F.col("kingdom") == kingdom
    if cls is not None:
        cond = cond & (F.col("class") == cls)
    return (df.filter(cond).withColumn("period", period_of(date_col, cut))
            .filter(F.col("period").isNotNull()))


def _counts_per_name(periods: DataFrame, name: str) -> DataFrame:
    # null names form their own group here; callers decide whether they count
    return (periods.groupBy(name)
            .agg(F.count_if(F.col("period") == "before").alias("n_before"),
                 F.count_if(F.col("period") == "after").alias("n_after")))


def name_periods(periods: DataFrame, name: str = "scientificName") -> DataFrame:
    """One row per non-null name: n_before, n_after (row counts).  One shuffle on the name,
    after map-side partial counts."""
    return _counts_per_name(periods.filter(F.col(name).isNotNull()), name)


def taxa_only_in(periods: DataFrame, name: str = "scientificName") -> DataFrame:
    """Names seen in one period and never in the other: side 'only_before' or 'only_after'."""
    per = name_periods(periods, name)
    side = (F.when(F.col("n_after") == 0, "only_before")
            .when(F.col("n_before") == 0, "only_after"))
    return per.select(name, side.alias("side")).filter(F.col("side").isNotNull())


def taxon_turnover(periods: DataFrame, name: str = "scientificName") -> DataFrame:
    """One row: n_before, n_after (rows, null names included), n_lost, n_gained (distinct
    non-null names seen in one period only)."""
    named = F.col(name).isNotNull()
    return _counts_per_name(periods, name).agg(
        F.sum("n_before").cast("bigint").alias("n_before"),
        F.sum("n_after").cast("bigint").alias("n_after"),
        F.count_if(named & (F.col("n_after") == 0)).alias("n_lost"),
        F.count_if(named & (F.col("n_before") == 0)).alias("n_gained"))


def name_status(periods: DataFrame, name: str = "scientificName") -> DataFrame:
    """Per name: n_before, n_after and status 'lost', 'gained' or 'kept'."""
    per = name_periods(periods, name)
    status = (F.when(F.col("n_after") == 0, "lost").when(F.col("n_before") == 0, "gained")
              .otherwise("kept"))
    return per.withColumn("status", status)


def distinct_taxa(df: DataFrame, order: tuple[str, ...] = ("download", "line_no"),
                  key: str = "taxonKey", columns: tuple[str, ...] = TAXON_COLUMNS) -> DataFrame:
    """One whole taxon row per ``taxonKey`` (nulls form one group), taken from the group's
    first row in input order.

    The first place of each taxon is found on three narrow columns; only those rows are
    then fetched whole.  The places are broadcast up to a checked number of taxa, so no
    wide row is shuffled or sorted.
    """
    place = F.struct(*order)
    first = stored(df.groupBy(key).agg(F.min(place).alias("_first")), "first-places")
    if first.count() <= BROADCAST_TAXA:
        first = F.broadcast(first)
    same = df[key].eqNullSafe(F.col("_key"))
    rows = df.withColumn("_place", place).join(first.withColumnRenamed(key, "_key"), same & (F.col("_place") == F.col("_first")))
    return rows.dropDuplicates(["_key"]).select(*columns)


def canonical_columns(df: DataFrame, name: str = "scientificName", rank: str = "taxonRank",
                      author: str = "scientificNameAuthorship") -> list[Column]:
    """The columns of :func:`canonicalize_names` as expressions over ``df``, in output order."""
    canonical, parsed = canonical_parts(F.col(name), F.col(rank))
    existing = F.col(author) if author in df.columns else F.lit(None).cast("string")
    filled = F.coalesce(F.nullif(existing, F.lit("")), parsed)
    cols = [canonical.alias(name) if c == name else
            filled.alias(author) if c == author else F.col(f"`{c}`")
            for c in df.columns]
    if author not in df.columns:
        cols.append(filled.alias(author))
    return cols


def canonicalize_names(df: DataFrame, name: str = "scientificName", rank: str = "taxonRank",
                       author: str = "scientificNameAuthorship") -> DataFrame:
    """Replace ``name`` with its canonical form; fill ``author`` only where null or empty.

    The authorship column is appended when the input lacks it.
    """
    return df.select(*canonical_columns(df, name, rank, author))


def taxon_checklist(df: DataFrame, key: str = "datasetKey", taxon: str = "taxonKey",
                    date_col: str = "eventDate") -> DataFrame:
    """Per (dataset, non-null taxon): n_records and the smallest and largest non-empty date text."""
    d = F.when(F.col(date_col) != "", F.col(date_col))
    return (df.filter(F.col(taxon).isNotNull()).groupBy(key, taxon)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min(d).alias("first_event"), F.max(d).alias("last_event")))


def approx_distinct_taxa(df: DataFrame, key: str = "datasetKey", taxon: str = "taxonKey",
                         rsd: float = 0.01) -> DataFrame:
    """Per dataset, a HyperLogLog++ estimate of its distinct non-null taxa (1% standard error)."""
    return df.groupBy(key).agg(F.approx_count_distinct(taxon, rsd).cast("double").alias("n_taxa_est"))
