"""Toxicity scoring with a support vector machine (SVM) on a subsequence string kernel.

The SVM assigns each word a margin. Margins are max-pooled over sentences and texts, so benign
text cannot dilute an insult. The kernel is robust to inserted characters, and borderline words
are rescored after deobfuscation. Words split by punctuation or spaces are also scored in their
rejoined form.
See ``loadbay.llm.toxicity_training`` for model training.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import (
    chunk_slices,
    consecutive_run_starts,
    flatten_code_points,
    with_computed_columns,
)
from loadbay.llm.columns import text_or_empty, temp_column_name
from loadbay.llm.subsequence_kernel import kernel_sums

THRESHOLD = 0.3

# A word with no similarity to any landmark falls on the margin of the clean class.
BIAS = -1.0
# Lower margins are clipped to this value, so those words count as equally benign.
MIN_MARGIN = -0.6

# Margin thresholds for a borderline word and for a clear insult, respectively.
_NEAR_MARGIN, _PLAIN_MARGIN = -0.3, 0.85
# Interpolation factor from an obfuscated insult's margin towards that of its deobfuscated form.
_CLEAR_INSULT_RATIO = 0.75
_ELONGATION_PATTERN = re.compile(r"(.)\1{2,}")
_CANDIDATE_BYTES = 16_384

_MAX_WORD_LENGTH = 100
_MAX_LENGTH_RUN_PATTERN = rf"[^\t-\r\x1c-\x1f\x85\pZ]{{{_MAX_WORD_LENGTH}}}"


@dataclass(frozen=True)
class ToxicityModel:
    """SVM weights per subsequence, and the Platt scaling parameters that map margins to scores."""

    weights: np.ndarray
    slope: float
    intercept: float


class WordOccurrences(NamedTuple):
    """The text index (``texts``) and vocabulary index (``entries``) of each word occurrence."""

    texts: np.ndarray
    entries: np.ndarray
    vocabulary: pa.Array


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability, from 0 to 1, that each full text is toxic.

    The score depends only on the text. Null or empty text gets the model's lowest score. No
    shuffle is needed, duplicate rows are preserved and empty input returns no rows.
    """

    def compute_scores(texts: pa.Array) -> list[np.ndarray]:
        words = tokenize_words(texts)
        max_margins = np.full(len(texts), MIN_MARGIN)
        margins = deobfuscated_margins(words.vocabulary, model.weights)
        np.maximum.at(max_margins, words.texts, margins[words.entries])
        return [logistic(model.slope * max_margins + model.intercept)]

    # Each distinct word is scored once per chunk, so larger chunks are more efficient.
    text_expr = text_or_empty(text)
    chunk_size = 4 * 1024 * 1024
    return with_computed_columns(
        docs, text_expr, f"`{output}` DOUBLE", compute_scores, chunk_size
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    score_column = temp_column_name()
    return (
        score_toxicity(docs, model, text, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )


def word_margins(
    words: pa.Array, weights: np.ndarray, least: float = MIN_MARGIN
) -> np.ndarray:
    """Return each word's SVM margin (positive for insults), clipped to a minimum of ``least``."""
    return kernel_sums(words, weights, least - BIAS) + BIAS


def deobfuscated_margins(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each word's margin, boosted when a deobfuscated variant is a clear insult.

    Borderline words, like ``idxiot``, are rescored with each interior letter deleted in turn.
    Words the model has learned as clean are not borderline, so they stay clean. Elongated words,
    like ``idiooot``, are rescored with repeated letters collapsed to one and to two.
    """
    base_margins = word_margins(words, weights)
    margins = base_margins.copy()
    borderline = np.flatnonzero(
        (base_margins > _NEAR_MARGIN) & (base_margins < _PLAIN_MARGIN)
    )
    for word_indices, generate_variants in (
        (borderline, _single_deletion_variants),
        (_find_elongated_words(words), _collapse_repeated_letters),
    ):
        candidates = words.take(word_indices)
        for chunk in chunk_slices(candidates, _CANDIDATE_BYTES):
            variants = pa.array(
                map(generate_variants, candidates[chunk].to_pylist()),
                pa.list_(pa.string()),
            )
            variant_margins = np.minimum(word_margins(variants.flatten(), weights), 1)
            toxic_variants = np.flatnonzero(variant_margins >= _PLAIN_MARGIN)
            matches = word_indices[chunk][
                pc.list_parent_indices(variants).to_numpy()[toxic_variants]
            ]
            np.maximum.at(
                margins,
                matches,
                base_margins[matches]
                + _CLEAR_INSULT_RATIO
                * (variant_margins[toxic_variants] - base_margins[matches]),
            )
    return margins


def _single_deletion_variants(word: str) -> list[str]:
    return [word[:i] + word[i + 1 :] for i in range(1, len(word) - 1)]


def _collapse_repeated_letters(word: str) -> list[str]:
    return [
        _ELONGATION_PATTERN.sub(replacement, word) for replacement in (r"\1", r"\1\1")
    ]


def _find_elongated_words(words: pa.Array) -> np.ndarray:
    """Return the indices of words in which a run of three identical letters starts."""
    code_points, offsets = flatten_code_points(words)
    starts = np.flatnonzero(
        (code_points[:-2] == code_points[1:-1]) & (code_points[:-2] == code_points[2:])
    )
    return np.unique(np.searchsorted(offsets, starts, side="right") - 1)


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def tokenize_words(texts: pa.Array) -> WordOccurrences:
    """Tokenize texts into lowercase words, stripping punctuation, symbols and digits.

    ``id.iot`` yields both ``idiot`` and its parts, and ``i d i o t`` also yields the joined word.
    Very long tokens are split into chunks to bound the memory used per word.
    """
    tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
    if pc.any(pc.greater(pc.binary_length(tokens.flatten()), _MAX_WORD_LENGTH)).as_py():
        wrapped_texts = pc.replace_substring_regex(
            texts, _MAX_LENGTH_RUN_PATTERN, r"\0 "
        )
        tokens = pc.utf8_split_whitespace(wrapped_texts.cast(pa.string()))
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", " "
    )
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    joined = pc.binary_join(parts, "")

    multipart_indices = np.flatnonzero(
        (pc.list_value_length(parts).to_numpy() > 1)[token_ids]
    )
    fragments = parts.take(token_ids[multipart_indices])
    fragment_text_indices = text_indices[multipart_indices][
        pc.list_parent_indices(fragments).to_numpy()
    ]

    letter_indices = np.flatnonzero((pc.utf8_length(joined).to_numpy() == 1)[token_ids])
    run_start_values = consecutive_run_starts(
        letter_indices + text_indices[letter_indices]
    )
    run_offsets = np.flatnonzero(
        (letter_indices + text_indices[letter_indices] - run_start_values)
        % _MAX_WORD_LENGTH
        == 0
    )
    letters = joined.take(token_ids[letter_indices])
    runs = pa.ListArray.from_arrays(
        np.append(run_offsets, len(letter_indices)), letters
    )

    words = pa.concat_arrays([joined, fragments.flatten(), pc.binary_join(runs, "")])
    words = words.dictionary_encode()
    word_indices = words.indices.to_numpy()
    return WordOccurrences(
        np.concatenate(
            [
                text_indices,
                fragment_text_indices,
                text_indices[letter_indices[run_offsets]],
            ]
        ),
        np.concatenate([word_indices[token_ids], word_indices[len(joined) :]]),
        words.dictionary,
    )
