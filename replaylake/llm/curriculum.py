"""Source mixing with weights that vary over training, implemented with built-in DataFrame functions only.

A source's *schedule* lists its weights at evenly spaced times from the start of training (0) to the end (1), linearly
interpolated in between. The total area under the schedule determines how many words the source contributes. The area
up to a given time is its cumulative demand, and each document is placed where that demand reaches its word offset.

The plan is computed from document sizes only, and the texts are joined back once at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylake.llm.rows import zip_with_index, get_shuffle_partitions, text_or_empty
from replaylake.llm.words import WORD_PATTERN
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import checkpoint


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, sorted by code point with nulls last."""
    sources_df, _ = zip_with_index(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    choices = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return sources_df.select(
        "row.source",
        F.get(choices, (F.col("number") % len(schedules)).cast("int")).alias("weights"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules_df: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    with_documents: bool = True,
) -> DataFrame:
    """Compute how many times, and at which points in training, each document is sampled.

    ``schedules_df`` has one row per ``source`` with two or more non-negative ``weights``. The word budget is ``share``
    times the total word count. Each source's target is capped at ``max_epochs`` times its size, and the excess is
    redistributed by weight. A source's documents are sampled whole, cycling through a seeded shuffle order, as long as
    their midpoint falls within the target. The sampled word count is therefore within half a document of the target.

    Returns one row per input row with ``doc_id``, the original row as a ``document`` struct, its ``size`` in words,
    ``source_size``, ``target``, and ``positions``, which holds one training position from 0 to 1 per sample.
    If ``with_documents`` is false, ``document`` is omitted and the texts are scanned only once.

    Null is a valid source, and sources without a schedule have weight 0. Null or blank texts have size 0 and are
    never sampled. Rows with null or duplicate ids are treated as regular documents, and tie-breaking is deterministic.
    Extra columns of any name are passed through, texts may have any length, and empty input yields empty output.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Bucket each source by the leading bits of the shuffle key, so no window partition holds an entire source.
    bucket_bits = (8 * get_shuffle_partitions(docs)).bit_length()
    sizes_df = docs.select(
        "doc_id",
        _row_fingerprint(),
        F.struct("source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        shuffle_key.alias("turn"),
        F.shiftright(shuffle_key, 64 - bucket_bits).alias("slot"),
    )
    sizes_df = checkpoint(sizes_df)
    buckets_df = checkpoint(
        sizes_df.groupBy("origin", "slot").agg(F.sum("size").alias("words"))
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("slot")
    ) - F.col("words")
    bucket_window = Window.partitionBy("origin", "slot").orderBy(
        "turn", "size", "fingerprint"
    )
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    offsets_df = (
        sizes_df.withColumn(
            "within", F.sum("size").over(cumulative_window) - F.col("size") / 2
        )
        .join(
            prepare_for_skew_join(
                buckets_df.select("origin", "slot", bucket_offset.alias("earlier"))
            ),
            ["origin", "slot"],
        )
        .join(
            prepare_for_skew_join(
                _compute_source_targets(buckets_df, schedules_df, share, max_epochs)
            ),
            "origin",
        )
    )
    midpoints = F.array(
        *[
            F.expr(f"{epoch} * source_size + earlier + within")
            for epoch in range(max_epochs)
        ]
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints, lambda midpoint: _demand_to_time(midpoint / F.col("target"))
    )
    plan_df = offsets_df.select(
        "doc_id",
        "fingerprint",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )
    return (
        _join_documents(plan_df, docs)
        if with_documents
        else plan_df.drop("fingerprint")
    )


def _row_fingerprint() -> Column:
    """Hash a row to distinguish rows sharing an id, unless their texts and stringified other columns are identical."""
    return F.xxhash64("text", F.struct("*").dropFields("text").cast("string")).alias(
        "fingerprint"
    )


def _join_documents(plan_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each plan row to its ``document``. Only repeated rows go through deduplication, which prevents fan-out."""
    plan_df = prepare_for_skew_join(
        plan_df.withColumnsRenamed({"doc_id": "planned_id", "fingerprint": "planned"})
    )
    keyed_df = docs.select(
        "doc_id", _row_fingerprint(), F.struct("*").alias("document")
    )
    duplicate_keys_df = prepare_for_skew_join(
        plan_df.groupBy("planned")
        .count()
        .filter("count > 1")
        .selectExpr("planned AS fingerprint")
    )
    if not duplicate_keys_df.isEmpty():
        deduped_df = keyed_df.join(
            duplicate_keys_df, "fingerprint", "left_semi"
        ).dropDuplicates(["doc_id", "fingerprint"])
        keyed_df = keyed_df.join(duplicate_keys_df, "fingerprint", "left_anti").union(
            deduped_df
        )
    join_cond = F.expr("doc_id <=> planned_id AND fingerprint = planned")
    return keyed_df.join(plan_df, join_cond).select(
        "doc_id", "document", "size", "source_size", "target", "positions"
    )


def build_training_order(plan_df: DataFrame, *, with_unused: bool = False) -> DataFrame:
    """Explode a plan into one row per sample, with ``epoch`` and ``position``, globally sorted by position.

    If ``with_unused`` is true, documents that are never sampled come last, with nulls in those two columns.
    """
    exploded_positions = (F.posexplode_outer if with_unused else F.posexplode)(
        "positions"
    ).alias("epoch", "position")
    return plan_df.select("*", exploded_positions).orderBy(
        F.asc_nulls_last("position"), "doc_id"
    )


def _compute_source_targets(
    buckets_df: DataFrame, schedules_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target, weights and ``areas``, the cumulative integral at each schedule point."""
    is_valid = F.expr("size(weights) >= 2 AND forall(weights, weight -> weight >= 0)")
    weights = F.when(is_valid, F.col("weights").cast("array<double>")).otherwise(
        F.raise_error(F.lit("a schedule needs two or more non-negative weights"))
    )
    areas_sql = """aggregate(sequence(1, size(weights) - 1), array(0D),
                         (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
    sources_df = checkpoint(
        buckets_df.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(
            schedules_df.select(
                F.struct("source").alias("origin"), weights.alias("weights")
            ),
            "origin",
            "left",
        )
        .withColumn("areas", F.expr(areas_sql))
        .withColumn(
            "weight",
            F.expr("coalesce(element_at(areas, -1) / (size(weights) - 1), 0D)"),
        )
    )
    word_cap = max_epochs * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = word_cap <= F.col("weight") * words_per_weight
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources_df.agg(*sums).first()
        )
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, word_cap)
            )
        words_per_weight = next_words_per_weight


def _demand_to_time(target_fraction: Column) -> Column:
    """Return the training time at which a source's cumulative demand reaches the given fraction of its target.

    Cumulative demand is quadratic between schedule points.
    """
    area = target_fraction * F.element_at("areas", -1)
    segment = F.greatest(
        F.size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1,
        F.lit(0),
    )
    remaining_area = area - F.get("areas", segment)
    w_start = F.get("weights", segment)
    w_end = F.get("weights", segment + 1)
    w_interpolated = F.sqrt(
        F.greatest(w_start * w_start + 2 * (w_end - w_start) * remaining_area, F.lit(0))
    )
    return (segment + 2 * remaining_area / (w_start + w_interpolated)) / (
        F.size("weights") - 1
    )
