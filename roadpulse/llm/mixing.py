"""Mix sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight, but may be
repeated ``max_epochs`` times at most.  Sources whose share exceeds that cap are
clamped to it and their excess is shared among the others by weight, until no
source is above its cap.  A source's target is then met by whole repetitions of
all its rows plus one more repetition of a seeded part of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadpulse.llm.staging import stage

# Rows are dealt by hash into this many buckets per source, so that only one
# bucket of each source has to be put in order to find where its sample ends.
BUCKET_BITS = 12
# Rows per source that may be exchanged to bring its sample closer to the target.
EXCHANGES = 2


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (columns ``size`` and ``weight``, one row each).

    The targets sum to the total size.  Weights that are NULL or not positive
    ask for nothing.  If all sources with a weight reach their cap, the rest of
    the total stays unassigned.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(0)).cast("double")
    level, clamped = None, -1
    while True:
        full = F.lit(False) if level is None else weight * F.lit(level) >= cap
        row = sources.agg(
            F.sum("size").alias("total"),
            F.sum(F.when(full, cap)).alias("fixed"),
            F.sum(F.when(~full, weight)).alias("open"),
            F.count_if(full).alias("clamped"),
        ).first()
        if row["clamped"] <= clamped or not row["open"]:
            break
        clamped = row["clamped"]
        level = max(0.0, (row["total"] or 0) - (row["fixed"] or 0.0)) / row["open"]
    wanted = F.lit(0.0) if level is None else F.least(weight * F.lit(level), cap)
    return sources.withColumn("target", wanted)


def _taken(ticket: Column) -> Column:
    """Whether a row is in the sample that its source's plan describes."""
    bucket = F.shiftrightunsigned(ticket, 64 - BUCKET_BITS)
    sampled = (bucket < F.col("last_bucket")) | ((bucket == F.col("last_bucket")) & (ticket <= F.col("last_ticket")))
    return F.coalesce(sampled, F.lit(False)) != F.array_contains("exchanged", ticket)


def _exchange(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Name one more row per source to add to or take from its sample, if that brings it closer to its size.

    A long row at the end of a small source's sample would else leave it far from the target.
    """
    sized = keyed.join(plan, F.col("_source").eqNullSafe(F.col("_mix_source"))).withColumn("_in", _taken(F.col("_ticket")))
    missing = stage(
        sized.groupBy(F.col("_source").alias("m_source")).agg(
            (F.max("part") - F.sum(F.when(F.col("_in"), F.col("_size")).otherwise(F.lit(0)))).alias("missing")
        ),
        "mix-missing",
    )
    left_over = F.abs(F.abs("missing") - F.col("_size"))
    best = (
        sized.join(missing, F.col("_source").eqNullSafe(F.col("m_source")))
        .where((F.col("_in") == (F.col("missing") < 0)) & (left_over < F.abs("missing")))
        .groupBy("m_source").agg(F.min_by("_ticket", F.struct(left_over, "_ticket")).alias("ticket"))
    )
    changed = F.when(F.col("ticket").isNull(), F.col("exchanged")).otherwise(
        F.when(F.array_contains("exchanged", F.col("ticket")), F.array_remove("exchanged", F.col("ticket")))
        .otherwise(F.array_append("exchanged", F.col("ticket")))
    )
    joined = plan.join(best, F.col("_mix_source").eqNullSafe(F.col("m_source")), "left")
    return stage(joined.withColumn("exchanged", changed).select(*plan.columns), "mix-exchange")


def mix(
    rows: DataFrame,
    weights: DataFrame,
    source: str = "source",
    size: str = "size",
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repetitions`` to every row.

    ``weights`` has one row per source: the source column and ``weight``; a NULL
    source is a source like any other.  ``repetitions`` is how often the mix takes
    the row (0 to ``max_epochs``, rounded up).  Which rows get the fractional
    repetition depends only on the seed and the row's own values, so reruns
    agree; rows equal in all columns are taken or left together.  A source's
    taken size misses its target by half of one row at most, mostly by far less.  Columns of ``rows`` named like the added ones are replaced.
    Sizes that are NULL or negative count as 0; an empty table gives an empty mix.
    """
    added = ("source_size", "target", "repetitions")
    amount = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
    ticket = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns])
    keyed = stage(
        rows.select(F.col(source).alias("_source"), amount.alias("_size"), ticket.alias("_ticket")), "mix-rows"
    ).withColumn("_bucket", F.shiftrightunsigned("_ticket", 64 - BUCKET_BITS))

    buckets = stage(
        keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("bucket_size")), "mix-buckets"
    )
    wanted = weights.groupBy(F.col(source).alias("w_source")).agg(F.max("weight").alias("weight"))
    sizes = buckets.groupBy("_source").agg(F.sum("bucket_size").alias("size"))
    sources = stage(
        sizes.join(wanted, sizes["_source"].eqNullSafe(wanted["w_source"]), "left").drop("w_source"),
        "mix-sources",
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    plan = (
        fill_targets(sources, max_epochs)
        .withColumn("whole", F.floor(rate))
        .withColumn("part", (rate - F.col("whole")) * F.col("size"))
    )

    # The bucket in which the fractional repetition of each source ends.
    upto = W.partitionBy("_source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, 0)
    ends = (
        buckets.withColumn("before", F.sum("bucket_size").over(upto) - F.col("bucket_size"))
        .withColumnRenamed("_source", "b_source")
        .join(plan, F.col("b_source").eqNullSafe(F.col("_source")))
        .where((F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("bucket_size")))
        .select("b_source", F.col("_bucket").alias("last_bucket"), (F.col("part") - F.col("before")).alias("rest"))
    )
    ends = stage(ends, "mix-ends")
    inside = W.partitionBy("b_source").orderBy("_ticket").rangeBetween(W.unboundedPreceding, 0)
    cuts = (
        keyed.join(ends, F.col("_source").eqNullSafe(F.col("b_source")) & (F.col("_bucket") == F.col("last_bucket")))
        .groupBy("b_source", "last_bucket", "rest", "_ticket")
        .agg(F.sum("_size").alias("_size"))
        .withColumn("middle", F.sum("_size").over(inside) - F.col("_size") / 2)
        .where(F.col("middle") <= F.col("rest"))
        .groupBy("b_source")
        .agg(F.max("_ticket").alias("last_ticket"))
    )
    cuts = ends.select(F.col("b_source").alias("e_source"), "last_bucket").join(
        cuts, F.col("e_source").eqNullSafe(F.col("b_source")), "left"
    )
    decided = stage(
        plan.join(cuts, F.col("_source").eqNullSafe(F.col("e_source")), "left").select(
            F.col("_source").alias("_mix_source"), F.col("size").alias("_mix_size"),
            F.col("target").alias("_mix_target"), "whole", "part", "last_bucket", "last_ticket",
            F.array().cast("array<long>").alias("exchanged"),
        ),
        "mix-plan",
    )
    for _ in range(EXCHANGES):
        decided = _exchange(keyed, decided)
    whole_rows = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"), F.col(source).alias("_source"), ticket.alias("_ticket")
    )
    return whole_rows.join(decided, F.col("_source").eqNullSafe(F.col("_mix_source"))).select(
        *[F.col(f"_row.`{c}`") for c in rows.columns if c not in added],
        F.col("_mix_size").alias("source_size"),
        F.col("_mix_target").alias("target"),
        (F.col("whole") + _taken(F.col("_ticket")).cast("int")).cast("int").alias("repetitions"),
    )
