"""Quality filters with thresholds calibrated to bound the false rejection rate.

Each rule has a signal and a nominal limit. A document's severity is its highest signal-to-limit
ratio. Within a stratum, such as a language, documents are rejected if their severity exceeds the
stratum's tolerance, so each rule's effective threshold is its limit times that tolerance.

Tolerances are selected by hypothesis testing, as in "Learn then Test" (Angelopoulos et al., 2021).
An exact binomial test on a labelled holdout certifies the tolerances in a fixed grid that reject
at most a given fraction of good documents. Tests within a stratum are nested, so they form a fixed
sequence that needs no multiple-testing correction. A Bonferroni correction is applied across
strata. Any choice of certified tolerances then satisfies the bound in all strata simultaneously.

Only DataFrame functions are used, and document text is never shuffled.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import (
    WORD_PATTERN,
    bind,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from loadbay.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Rule name -> (numerator column, denominator column, nominal limit of the ratio).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "non_letters": ("n_non_letters", "word_chars", 0.25),
    "long_words": ("word_chars", "n_words", 12.0),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
}

TOLERANCES = tuple(2 ** (step / 4) for step in range(-4, 25))

_TERMS_PER_BLOCK = 4096


def measure_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, tuple[str, str, float]] = RULES,
) -> DataFrame:
    """Add full-text statistics, ``severity``, ``worst_rule`` and ``base_failed`` to each document.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words in any eight-word window that occurs more than once; windows
    are compared by 64-bit hash. A text fails the base rules if it has fewer than 20 words or more
    than 30% of its words are in repeated windows.

    Null texts are treated as empty: they have zero counts and severity and fail the base rules.
    Ties for ``worst_rule`` go to the name that sorts last. Duplicate rows are preserved, empty
    input returns an empty DataFrame, and existing columns with the output names are replaced.
    """
    stats_df = with_struct_fields(docs, bind(text_or_empty(text), _compute_text_stats))
    rule_severities = (
        F.struct(
            F.zeroifnull(F.try_divide(numerator, denominator) / limit).alias(
                "severity"
            ),
            F.lit(name).alias("worst_rule"),
        )
        for name, (numerator, denominator, limit) in rules.items()
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(
        stats_df, F.array_max(F.array(*rule_severities))
    ).withColumn("base_failed", base_failed)


def calibrate_tolerances(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    id_column: str = "doc_id",
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a ``tolerance`` per ``stratum`` from documents labelled 1 (good) or 0 (bad).

    At the given ``confidence``, no stratum rejects more than ``max_false_rejection`` of its good
    documents that pass the base rules, provided the labelled documents are a random sample. The
    certified tolerance with the fewest holdout errors is selected, with ties going to the most
    lenient. Each row also includes the holdout counts and ``p_value``.

    A stratum is omitted if it has too few labels to certify a tolerance that reduces errors. Null
    is a valid stratum. Other label values and null IDs are ignored. Duplicate texts count once
    because they are not independent samples.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "the share must lie between 0 and 1, and the confidence between 0.5 and 1"
        )
    int_labels_df = labels_df.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    )
    holdout_df = metrics_df.filter(~F.col("base_failed")).select(
        F.col(id_column).alias("id"),
        F.col(stratum).alias("stratum"),
        "text_hash",
        F.size(
            F.filter(F.lit(list(TOLERANCES)), lambda t: t < F.col("severity"))
        ).alias("above"),
    )
    histogram_df = materialize(
        holdout_df.join(
            int_labels_df.filter(F.col("label").isin(0, 1)).distinct(), "id"
        )
        .groupBy("stratum", "label", "above")
        .agg(F.count_distinct("text_hash").alias("texts"))
    )
    n_strata = histogram_df.select("stratum").distinct().count()

    def count_texts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("texts")).otherwise(0))

    is_good = F.col("label") == 1
    is_rejected = F.col("above") > F.col("step")
    candidates_df = (
        histogram_df.select(
            "*", F.posexplode(F.lit(list(TOLERANCES))).alias("step", "tolerance")
        )
        .groupBy("stratum", "tolerance")
        .agg(
            count_texts(is_good).alias("good"),
            count_texts(is_good & is_rejected).alias("good_rejected"),
            count_texts(~is_good).alias("bad"),
            count_texts(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    false_rejections = F.col("good_rejected")
    trials = F.col("good")
    net_gain = F.col("bad_rejected") - false_rejections
    certified_df = (
        candidates_df.filter(
            (net_gain > 0) & (false_rejections < max_false_rejection * trials)
        )
        .withColumn(
            "p_value", binomial_cdf(false_rejections, trials, max_false_rejection)
        )
        .filter(F.col("p_value") * n_strata <= 1 - confidence)
    )
    best_candidate = F.max_by(
        F.struct(*certified_df.columns[1:]), F.struct(net_gain, "tolerance")
    )
    selected_df = certified_df.groupBy("stratum").agg(best_candidate.alias("best"))
    return materialize(selected_df.select("stratum", "best.*"))


def apply_quality_tolerances(
    metrics_df: DataFrame, tolerances_df: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add or replace each document's ``tolerance`` and ``kept`` flag.

    A document is kept if it passes the base rules and its severity is at most the tolerance.
    Strata without a tolerance use only the base rules, so the false rejection bound still holds.
    """
    join_key = temp_column_name()
    tolerance_column = temp_column_name()
    lookup_df = tolerances_df.select("stratum", "tolerance").toDF(
        join_key, tolerance_column
    )
    joined_df = metrics_df.join(
        lookup_df, F.col(stratum).eqNullSafe(F.col(join_key)), "left"
    )
    within_tolerance = F.col(tolerance_column).isNull() | (
        F.col("severity") <= F.col(tolerance_column)
    )
    output_columns = {
        "tolerance": F.col(tolerance_column),
        "kept": ~F.col("base_failed") & within_tolerance,
    }
    return joined_df.withColumns(output_columns).drop(join_key, tolerance_column)


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial probability ``P(X <= successes)``.

    Terms are summed in log space to avoid underflow, and in blocks so that memory use does not
    grow with the holdout size.
    """

    def make_state(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(state: Column, k: Column) -> Column:
        log_term = state["term"] + F.log((trials - k + 1) / k * (rate / (1 - rate)))
        log_total = F.greatest(log_term, state["total"]) + F.log1p(
            F.exp(-F.abs(log_term - state["total"]))
        )
        return F.when(k == 0, state).otherwise(make_state(log_term, log_total))

    def add_block(state: Column, block_start: Column) -> Column:
        block_end = F.least(block_start + (_TERMS_PER_BLOCK - 1), successes)
        return F.aggregate(F.sequence(block_start, block_end), state, add_term)

    log_p_zero = trials * math.log1p(-rate)
    block_starts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_BLOCK))
    return F.exp(
        F.aggregate(block_starts, make_state(log_p_zero, log_p_zero), add_block)[
            "total"
        ]
    )


def _compute_text_stats(text: Column) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "text_hash": F.xxhash64(text),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(windows: Column) -> Column:
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("hash"), i.alias("start"))
        )
        starts = bind(F.sort_array(indexed_windows), _repeated_window_starts)
        return F.when(has_repeats, bind(starts, _count_covered_words)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(hashes, count_from_hashes)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start offsets of repeated windows. ``windows`` must be sorted by hash."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous_hash, next_hash = (
            F.get(windows, index + offset)["hash"] for offset in (-1, 1)
        )
        return (window["hash"] == previous_hash) | (window["hash"] == next_hash)

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
