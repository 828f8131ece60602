"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split
into blocks with a fixed word count. Slot ``i`` of the training stream is assigned to the source whose
cumulative weight range contains the ``i``-th van der Corput point, and a source's ``n``-th slot holds its
``n``-th block. Any contiguous range of slots therefore closely matches the target proportions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from ridecast.llm.tables import Materializer, select_by_row_key, row_key, workspace
from ridecast.llm.words import NOT_SPACE
from ridecast.operators.ordered import with_running_totals
from ridecast.session import materialize


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. Stores positions only, not document text.

    ``sources``
        One row per ``source``, with its ``source_size`` and ``target`` in words, and its number of ``blocks``.
    ``documents``
        One row per input row, with a unique ``row`` id, ``row_key``, ``source`` and ``size``.
    ``schedule``
        One row per document segment and ``epoch``: ``n_words`` of ``row`` starting at ``first_word``, placed at
        ``position`` in ``slot``. Slot numbers order the stream and have gaps. Only a source's last block may be partial.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others
    by weight. A source's scheduled word count equals its rounded target. The plan is deterministic and
    independent of input partitioning.

    Words are split on ASCII whitespace. Null and empty texts have size 0 and are never sampled, and long texts
    span multiple blocks. A null source is treated like any other. Sources without a positive weight get no
    allocation, and multiple weights for a source are summed. Every row is a separate document, regardless of
    its id. Other columns are ignored. An empty input returns an empty plan.
    """
    word_count = coalesce(regexp_count("text", lit(f"{NOT_SPACE}+")), lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(row_key("source"), "source", word_count.alias("size"))
    documents = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    sources = materialize(
        _with_blocks(
            _compute_source_targets(documents, weights, budget, max_epochs), block_words
        )
    )
    with workspace(docs.sparkSession) as store:
        active_sources = sources.filter("blocks > 0")
        segments = _split_into_blocks(
            documents, active_sources, block_words, seed, store
        )
        schedule = segments.join(
            _assign_block_slots(active_sources, store), ["stream", "block"]
        )
        columns = [
            "slot",
            "position",
            "row",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        ]
        return MixPlan(sources, documents, materialize(schedule.select(*columns)))


def compute_word_allocations(plan: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``first_slot`` per input row."""
    allocations = plan.schedule.groupBy("row").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    rows = _join_on_source(
        plan.documents.join(allocations, "row", "left"), plan.sources
    ).fillna({"taken": 0})
    return rows.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs``, unchanged, once for every epoch in which it is sampled.

    The document that crosses a source's target is included in full if at least half of it is scheduled.
    """
    epoch_allocations = plan.schedule.groupBy("row", "epoch").agg(
        F.sum("n_words").alias("taken")
    )
    return select_by_row_key(
        docs,
        epoch_allocations.join(plan.documents, "row").filter("2 * taken >= size"),
        row_key("source"),
    )


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    renamed = right.withColumnRenamed("source", "same_source")
    return left.join(renamed, col("source").eqNullSafe(col("same_source")), how).drop(
        "same_source"
    )


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: every source gets the same words per unit weight, up to its capacity.

    Each candidate level assumes that all earlier sources in saturation order are at capacity. A wrong assumption
    underestimates the level, so the true level is the maximum candidate and no iteration is needed.
    """
    source_sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = coalesce("weight", lit(0.0))
    capacity = max_epochs * col("source_size")
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = coalesce(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        budget * F.sum("source_size").over(full_window) - allocated, remaining_weight
    )
    target = least(
        capacity, weight * coalesce(F.max("level").over(full_window), lit(0.0))
    )
    levels = _join_on_source(source_sizes, positive_weights, "left").withColumn(
        "level", level
    )
    return levels.select("source", "source_size", "n_documents", target.alias("target"))


def _with_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks`` and ``stream`` (its cumulative block offset)."""
    cumulative_blocks = F.sum("blocks").over(Window.orderBy("source"))
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn("stream", cumulative_blocks - col("blocks"))
    )


def _assign_block_slots(sources: DataFrame, store: Materializer) -> DataFrame:
    """Assign a slot to each block of each source, returning ``stream``, ``block`` and ``slot``.

    Scaled by ``2**bits``, the first ``2**bits`` van der Corput points are a permutation of ``range(2**bits)``.
    Each source therefore gets exactly one slot per block. Points beyond the last source's range are skipped.
    """
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    reversed_bits = (
        shiftleft(shiftright("slot", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", reduce(Column.bitwiseOR, reversed_bits))
    )

    # Bin the points and source ranges into grid cells to turn the range join into an equi-join.
    cell_bits = bits // 2
    last_point = col("stream") + col("blocks") - 1
    cells = sequence(shiftright("stream", cell_bits), shiftright(last_point, cell_bits))
    source_ranges = store(
        sources.select("stream", "blocks", explode(cells).alias("cell"))
    )
    slots = store(
        points.join(source_ranges, shiftright("point", cell_bits) == col("cell"))
        .filter(col("point").between(col("stream"), last_point))
        .select("stream", "slot", lit(1).alias("slots"))
    )
    ranked = with_running_totals(
        slots, ["slots"], "slot", shiftright("slot", cell_bits), by=["stream"]
    )
    return ranked.select("stream", (col("slots_so_far") - 1).alias("block"), "slot")


def _split_into_blocks(
    documents: DataFrame,
    sources: DataFrame,
    block_words: int,
    seed: int,
    store: Materializer,
) -> DataFrame:
    """Reshuffle each source's documents per epoch, truncate to its quota and split at block boundaries."""
    # Use about sqrt(n) buckets for a source of n documents, limiting each task to about sqrt(n) of them.
    n_buckets = ceil(sqrt("n_documents"))
    epoch_docs = store(
        _join_on_source(documents.filter("size > 0"), sources)
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("int((quota - 1) div source_size)")))
        )
        .withColumn(
            "draw", shiftrightunsigned(xxhash64("row_key", "epoch", lit(seed)), 24)
        )
        .select(
            *("stream", "quota", "row", "row_key.doc_id", "size", "epoch"),
            (col("epoch") * n_buckets + shiftright(col("draw") * n_buckets, 40)).alias(
                "bucket"
            ),
            struct("draw", "row_key", "row").alias("order"),
        )
    )
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    return (
        with_running_totals(epoch_docs, ["size"], "order", col("bucket"), by=["stream"])
        .withColumns(
            {
                "start": col("size_so_far") - col("size"),
                "end": least("size_so_far", "quota"),
            }
        )
        .filter(col("start") < col("end"))
        .withColumn(
            "block",
            explode(
                expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
            ),
        )
        .withColumns(
            {
                "position": segment_start - block_start,
                "first_word": segment_start - col("start"),
                "n_words": least("end", block_start + block_words) - segment_start,
            }
        )
    )
