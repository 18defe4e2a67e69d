"""Splitting pairs by subject: in time order for evaluation, at random for tuning.

A subject's pairs always stay together.  The chronological split needs each
subject's exact position in the time order.  A window without a partition
key would pull every subject into one task, so instead the subjects are
range-partitioned by a global sort (balanced by sampling), each partition's
size is counted (one number per partition: a bounded result), and a
subject's position is its partition's offset plus its index inside the
partition.  The sorted subjects are checkpointed first, so the counts and
the positions are computed from the same materialised order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import checkpoint_root

SPLITS = ("train", "validation", "test")


def subject_first_dates(pairs: DataFrame, subject: str = "a_offer_id", date: str = "a_actual_dt") -> DataFrame:
    """Each subject with its earliest observation time."""
    return pairs.groupBy(subject).agg(F.min(date).alias("first_dt"))


def place_in_order(ordered: DataFrame, counted: Column | None = None) -> DataFrame:
    """Add ``position``: how many rows come before each one in a sorted table, or what ``counted`` adds up to there."""
    checkpoint_root(ordered.sparkSession)
    counts = F.lit(1) if counted is None else counted.cast("long")
    ordered = (ordered.withColumn("_counts", counts).withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    # One row per partition of the sorted table: bounded by the partition count.
    sizes = sorted(ordered.groupBy("_part").agg(F.sum("_counts").alias("n")).collect())
    offsets, running = [], 0
    for r in sizes:
        offsets += [F.lit(r["_part"]), F.lit(running)]
        running += r["n"]
    before = F.element_at(F.create_map(*offsets) if offsets else F.create_map().cast("map<int,bigint>"), F.col("_part"))
    if counted is None:
        first = F.shiftleft(F.col("_part").cast("long"), 33)  # row numbers restart there in every partition
        inside = F.col("_row") - first
    else:
        inside = F.coalesce(F.sum("_counts").over(
            Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ordered.withColumn("position", (before + inside).cast("long")).drop("_counts", "_part", "_row")


def subject_positions(subjects: DataFrame, subject: str = "a_offer_id") -> DataFrame:
    """Add ``position`` (0-based) in the order (first_dt nulls last, subject id)."""
    return place_in_order(subjects.orderBy(F.col("first_dt").asc_nulls_last(), F.col(subject).asc()))


def assign_chronological(subjects: DataFrame, fractions: Sequence[float] = (0.8, 0.1),
                         subject: str = "a_offer_id") -> DataFrame:
    """``(subject, split)``: the first ``floor(0.8 n)`` subjects train, next ``floor(0.1 n)`` validation."""
    positioned = subject_positions(subjects, subject)
    n = positioned.count()
    n_train = int(n * fractions[0])
    n_val = int(n * fractions[1])
    split = (F.when(F.col("position") < n_train, "train")
             .when(F.col("position") < n_train + n_val, "validation").otherwise("test"))
    return positioned.select(subject, "first_dt", split.alias("split"))


def chronological_split(pairs: DataFrame, fractions: Sequence[float] = (0.8, 0.1),
                        subject: str = "a_offer_id", date: str = "a_actual_dt",
                        assignment: DataFrame | None = None) -> DataFrame:
    """Every pair row with the ``split`` of its subject, subjects ordered by first date."""
    if assignment is None:
        assignment = assign_chronological(subject_first_dates(pairs, subject, date), fractions, subject)
    return pairs.join(assignment.select(subject, "split"), subject, "inner").select(*pairs.columns, "split")


def random_holdout(pairs: DataFrame, seed: int = 42, fractions: Sequence[float] = (0.8, 0.1, 0.1),
                   subject: str = "a_offer_id") -> DataFrame:
    """``(subject, split)`` drawn from the seed and the subject id alone.

    A 53-bit hash of (id, seed) gives a uniform number in [0, 1); the
    assignment does not depend on row order or partitioning.
    """
    u = (F.xxhash64(F.col(subject), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    c1 = fractions[0]
    c2 = fractions[0] + fractions[1]
    split = F.when(u < c1, "train").when(u < c2, "validation").otherwise("test")
    return pairs.select(subject).distinct().select(subject, split.alias("split"))


def split_sizes(split_pairs: DataFrame, subject: str = "a_offer_id") -> DataFrame:
    """Pair and subject counts per split; all three splits appear."""
    spark = split_pairs.sparkSession
    sizes = split_pairs.groupBy("split").agg(F.count(F.lit(1)).alias("pairs"),
                                             F.count_distinct(subject).alias("subjects"))
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, _order int")
    return (names.join(sizes, "split", "left")
            .select("split", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    F.coalesce("subjects", F.lit(0)).cast("bigint").alias("subjects")))
