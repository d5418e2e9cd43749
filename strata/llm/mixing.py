"""Mixing sources to target weights by Poisson replication.

A document of a source gets a number of copies drawn from a Poisson distribution whose mean is
the repetition rate that brings its source to its target share. The draw inverts the
distribution at a number hashed from the seed and the document, so every rerun, and every
retried task, makes the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rate tables of up to this many sources are broadcast; larger ones are joined by Spark's choice.
BROADCAST_SOURCES = 50_000
_UNIT = float(1 << 53)
_PART_RATE = 500.0


def hashed_uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") / F.lit(_UNIT)


def poisson_count(rate: Column, seed: int, *columns: Column) -> Column:
    """A Poisson(rate) count: the least k whose distribution function exceeds a hashed number.

    Probabilities are added term by term, up to twelve standard deviations beyond the mean, past
    which a 53-bit number cannot reach. A rate above ``_PART_RATE`` is drawn as a sum of equal
    parts, because the first term of a larger one is too small for a double.
    """
    parts = F.greatest(F.lit(1), F.ceil(rate / _PART_RATE).cast("int"))
    mean = rate / parts
    most = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")

    def draw(part: Column) -> Column:
        uniform = hashed_uniform(seed, part, *columns)
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("k"))

        def step(state: Column, k: Column) -> Column:
            p = state["p"] * mean / k
            return F.when(uniform < state["below"], state).otherwise(
                F.struct(p.alias("p"), (state["below"] + p).alias("below"), k.alias("k"))
            )

        return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["k"])

    total = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + draw(part))
    return F.when(rate > 0, total).otherwise(F.lit(0))


def source_rates(
    docs: DataFrame,
    source_column: str = "source",
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Per source (null is a source too): source, n_docs, share (target) and rate (mean copies).

    ``weights`` gives target weights by source; sources it does not name get none. Without it
    all sources weigh the same. The mix holds ``epochs`` times as many documents as the input.
    """
    counts = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        weighed = counts.withColumn("weight", F.lit(1.0))
    else:
        named = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "named string, weight double"
        )
        weighed = counts.join(named, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "n_docs", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    total = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("n_docs").alias("all_docs"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return weighed.crossJoin(F.broadcast(total)).select(
        "source", "n_docs", share.alias("share"),
        (share * F.lit(float(epochs)) * F.col("all_docs") / F.col("n_docs")).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    id_column: str = "doc_id",
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs``, each repeated by its own draw, in a random order over the cluster.

    The columns are those of ``docs``. A row's draw depends on the seed and on all its values but
    maps, so rows with null or repeated ids have draws of their own, and only rows that are equal
    throughout draw equal counts. A null source is a source of its own. An empty table gives no
    rows. The order depends on hashes of seed, row and copy alone.
    """
    rates = source_rates(docs, source_column, weights, epochs)
    rates = rates.select(F.struct("source", "rate").alias("_mix_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # Rows travel as one struct, so no column of theirs can clash with the columns used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_mix_row"))
    source = F.col("_mix_row")[source_column]
    # The id comes first, as hashing goes on from one value to the next.
    values = [id_column, *(c for c, kind in docs.dtypes if c != id_column and "map<" not in kind and "variant" not in kind)]
    row_hash = F.xxhash64(*[F.col("_mix_row")[c] for c in values])
    joined = rows.join(rates, source.eqNullSafe(F.col("_mix_rate.source")))
    copies = joined.withColumn("_mix_hash", row_hash).select(
        "_mix_row",
        "_mix_hash",
        poisson_count(F.col("_mix_rate.rate"), seed, F.col("_mix_hash")).alias("_mix_n"),
    ).filter("_mix_n > 0")
    copies = copies.select("_mix_row", "_mix_hash", F.explode(F.sequence(F.lit(1), F.col("_mix_n"))).alias("_mix_copy"))
    # A hash deals the rows over the tasks and another orders them there: a random order overall,
    # without the extra pass that range partitioning needs.
    place = [F.col("_mix_hash"), F.col("_mix_copy")]
    return (
        copies.repartition(F.xxhash64(F.lit(seed + 1), *place))
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 2), *place))
        .select("_mix_row.*")
    )
