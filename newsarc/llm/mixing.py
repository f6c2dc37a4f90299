"""Mix the sources of a corpus to target weights.

Each source gets a target number of words.  Every document of the source is then expected
to appear ``target / source size`` times; the expected copies are summed along the source, one
random offset is added, and a document is emitted once for every whole number that the
running sum crosses in it (systematic sampling).

Documents run in order of size, so that any stretch of the sum holds documents of like size
and the words taken come close to the target.  The sum is taken in blocks and then over the
block totals, so a source that holds most of the corpus is spread over many tasks.  It is kept in
fixed-point whole numbers, so that it does not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsarc.llm.staging import staged
from newsarc.llm.words import WORD

#: Binary places of the expected copies.
PLACES = 24
BLOCK_ROWS = 20_000
#: Random offsets that are drawn for each source; the one whose words come nearest the target counts.
DRAWS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source with its size and its target number of words.

    Sources in code-point order (null last) take the ``weights`` in turn and divide ``share``
    times the size of the corpus by them.  A target stops at ``most`` times the source's size; what is
    left over goes to the other sources by weight.  The table has one row per source of the mixture,
    so its windows fit one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = (
        sources.withColumn("source_no", number)
        .withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
        .withColumn("ceiling", F.col("source_size") * float(most))
        .withColumn("wanted", F.sum("source_size").over(everything) * float(share))
    )
    # A source is full if the words left, divided by the weights left, lift it to its ceiling.
    rising = Window.orderBy(F.col("ceiling") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("ceiling").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    filled = ranked.withColumn("full", (F.col("wanted") - before) * F.col("weight") >= F.col("ceiling") * weight_left)
    used = F.sum(F.when(F.col("full"), F.col("ceiling")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("ceiling")).otherwise(F.try_divide((F.col("wanted") - used) * F.col("weight"), open_weight))
    return filled.select("source", "source_no", "source_size", target.alias("target"))


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often each document appears in the mix: doc_id, source, size, source_size, target, copies, taken.

    Rows with the same ``doc_id`` and source are drawn together and count as one document.  A null or
    empty text has size 0.  A null source is a source of its own; an empty table gives an empty plan.
    ``taken`` is ``size * copies``.  The same input and seed give the same plan.
    """
    measured = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = staged(measured.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mixing-sizes")
    blocks = max(1, math.ceil(sizes.count() / BLOCK_ROWS))

    one = 1 << PLACES
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of_source")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("expected", F.round(copies * one).cast("long"))
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 2).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    )
    block = ["source_no", "size_class", "block"]
    earlier = Window.partitionBy("source_no").orderBy("size_class", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        expected.groupBy(block)
        .agg(F.sum("expected").alias("total"))
        .select(*block, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy(block).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = expected.withColumn("inside", F.sum("expected").over(inside)).join(starts, block)
    reached = staged(
        summed.select("doc_id", "source", "size", "source_no", "source_size", "target", "expected",
                      (F.col("start") + F.col("inside")).alias("reached")),
        "mixing-sums",
    )

    def crossed(offset: Column) -> Column:
        up_to = F.col("reached") + offset
        return F.shiftright(up_to, PLACES) - F.shiftright(up_to - F.col("expected"), PLACES)

    offsets = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col("source_no")), F.lit(one)) for k in range(DRAWS)]
    tried = reached.groupBy("source_no", "target").agg(
        *(F.sum(F.col("size") * crossed(offset)).alias(f"taken_{k}") for k, offset in enumerate(offsets))
    )
    nearest = F.array_min(
        F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), offset.alias("offset")) for k, offset in enumerate(offsets)))
    )
    chosen = tried.select("source_no", nearest["offset"].alias("offset"))
    emitted = reached.join(chosen, "source_no").withColumn("copies", crossed(F.col("offset")))
    return emitted.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(docs: DataFrame, **plan_options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the plan says, with the same columns."""
    plan = mixing_plan(docs, **plan_options).where("copies > 0")
    plan = plan.select(F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"), F.col("copies").alias("_mix_copies"))
    same = docs["doc_id"].eqNullSafe(plan["_mix_id"]) & docs["source"].eqNullSafe(plan["_mix_source"])
    repeated = docs.join(plan, same).withColumn("_mix_copy", F.explode(F.expr("sequence(1L, _mix_copies)")))
    return repeated.select(*docs.columns)


def mixing_report(spark, tables_dir: str) -> DataFrame:
    """Words that each document of ``documents`` gives to the mix of all sources."""
    plan = mixing_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")
