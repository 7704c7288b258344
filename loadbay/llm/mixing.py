"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in pseudorandom order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's
target. Sorting all queues by finish time interleaves the sources proportionally throughout the
mix, which is then truncated at the word budget.

Both cumulative sums are partitioned into roughly sqrt(row count) ranges, so no task has to hold an
entire source, however large. Only DataFrame functions and hashes are used, so results are
deterministic regardless of partitioning. Only the final join shuffles document text. Weights and
targets have one row per source and are computed in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.columns import WORD_PATTERN, document_key, temp_column_name
from loadbay.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` has the columns ``source`` and ``weight``. Sources with a missing, null or
    non-positive weight are excluded, and duplicate entries are summed. The budget is
    ``budget_share`` times the total word count. Each source is capped at ``max_epochs`` passes,
    and any shortfall is redistributed to the other sources by weight.
    """

    weights: DataFrame
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget cannot be negative, and there must be at least one epoch"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources_df = docs.select(F.col(source).alias("source")).distinct()
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return sources_df.withColumn(
        "weight", F.lit([float(w) for w in cycle])[source_index % len(cycle)]
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per document.

    Each row has the ID, source, ``size`` in words, ``source_size``, the source's ``target``, the
    number of ``copies`` and the words ``taken``. Documents are never split, so a source can miss
    its target by about one document. The total never exceeds the budget.

    Null or blank texts have size 0 and are never selected. Null is a valid source or ID. Rows with
    the same ID, source and text all count and are selected together. Ties in finish time are
    broken by source and ID. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sizes_df = _compute_document_sizes(docs, id_column, text, source)
    targets_df = _compute_source_targets(sizes_df, config)
    copy_counts_df = (
        _build_schedule(sizes_df, targets_df, config).groupBy("queue", "key").count()
    )
    copies = F.zeroifnull("count")
    return (
        sizes_df.join(copy_counts_df, ["queue", "key"], "left")
        .join(targets_df, "queue")
        .select(
            F.col("key.id").alias(id_column),
            F.col("queue.source").alias(source),
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the input rows, unchanged, in schedule order and repeated as ``plan_mix`` specifies."""
    sizes_df = _compute_document_sizes(docs, id_column, text, source)
    temp_columns = queue, key, position = (
        temp_column_name(),
        temp_column_name(),
        temp_column_name(),
    )
    schedule_df = materialize(
        _build_schedule(sizes_df, _compute_source_targets(sizes_df, config), config)
    ).toDF(*temp_columns)
    keyed_df = docs.withColumns(
        {queue: _source_join_key(source), key: document_key(id_column, text)}
    )
    return (
        keyed_df.join(schedule_df, [queue, key]).orderBy(position).drop(*temp_columns)
    )


def _source_join_key(source: str) -> Column:
    """Wrap the source column in a struct to form a null-safe join key."""
    return F.struct(F.col(source).alias("source"))


def _compute_document_sizes(
    docs: DataFrame, id_column: str, text: str, source: str
) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    columns = _source_join_key(source), document_key(id_column, text), word_count
    return materialize(docs.select(*columns).toDF("queue", "key", "size"))


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target``, the ``budget`` and the range counts."""
    weights_df = (
        config.weights.filter(F.col("weight") > 0)
        .groupBy(_source_join_key("source").alias("queue"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    global_window = Window.partitionBy()
    sources_df = (
        sizes_df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(weights_df, "queue", "left")
        .withColumn(
            "budget",
            F.sum("source_size").over(global_window) * float(config.budget_share),
        )
        .withColumn("source_ranges", F.ceil(F.sqrt("rows")))
        .withColumn("time_ranges", F.ceil(F.sqrt(F.sum("rows").over(global_window))))
    )
    # Water-filling: sources reach capacity in this order as the level (words per unit of weight)
    # rises. For each source, compute the level assuming all earlier sources are at capacity and
    # the others share the remaining budget. The true level is the maximum of these candidates.
    capacity = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    saturation_order = capacity / weight, F.col("queue")
    preceding_window = Window.orderBy(*saturation_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = Window.orderBy(*(key.desc() for key in saturation_order))
    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum(F.when(weight > 0, capacity)).over(preceding_window)
    )
    levels_df = sources_df.withColumn(
        "level", remaining_budget / F.sum(weight).over(remaining_window)
    )
    target = F.least(
        capacity, F.zeroifnull(weight * F.max("level").over(global_window))
    )
    return materialize(
        levels_df.withColumn("target", target).drop("rows", "weight", "level")
    )


def _build_schedule(
    sizes_df: DataFrame, targets_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each selected copy's ``queue``, ``key`` and ``position`` (cumulative word count)."""
    entries_df = sizes_df.groupBy("queue", "key").agg(F.sum("size").alias("words"))
    eligible_df = entries_df.filter(F.col("words") > 0).join(
        targets_df.filter(F.col("target") > 0), "queue"
    )
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(config.max_epochs - 1)
    )
    queued_df = (
        eligible_df.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "key"))
        .withColumn("range", F.pmod("draw", "source_ranges"))
    )
    queued_df = _with_cumulative_words(queued_df, ["queue", "epoch"], ["draw", "key"])
    finish_time = (F.col("epoch") * F.col("source_size") + F.col("running")) / F.col(
        "target"
    )
    # Every source advances at a constant rate and reaches its target at time 1, so equal time
    # ranges hold equal shares of the mix. The sort's range boundaries therefore need no sampling.
    time_range = F.floor(finish_time * F.col("time_ranges")).alias("range")
    finish_times_df = queued_df.select(
        "queue", "key", "words", "budget", finish_time.alias("finish"), time_range
    )
    ordered_df = _with_cumulative_words(
        materialize(finish_times_df), [], ["finish", "queue", "key"]
    )
    within_budget_df = ordered_df.filter(F.col("running") <= F.col("budget"))
    return within_budget_df.select("queue", "key", F.col("running").alias("position"))


def _with_cumulative_words(
    df: DataFrame, group_keys: list[str], sort_keys: list[str]
) -> DataFrame:
    """Add a ``running`` sum of ``words`` per group, ordered by ``range``, then ``sort_keys``."""
    partition_keys = [*group_keys, "range"]
    totals_df = df.groupBy(*partition_keys).agg(F.sum("words").alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy(*group_keys).orderBy("range")
    ) - F.col("total")
    offsets_df = materialize(
        totals_df.select(*partition_keys, range_offset.alias("earlier"))
    )
    range_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("earlier") + F.sum("words").over(range_window)
    return (
        df.join(offsets_df, partition_keys)
        .withColumn("running", running_total)
        .drop("earlier")
    )
