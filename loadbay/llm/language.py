"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams (n = 1 to 4) shared by
two passages, normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, EMNLP 2014).
Presence ignores frequency, so a single foreign-language quotation could dominate a long text. Each
text is therefore split into passages, and its kernel value is the mean over those passages.

A subset of training passages serves as Nystrom landmarks for one-vs-rest ridge regression. A batch
of passages is scored as ``presence @ landmarks.T @ coefficients``. The product of the last two
factors is precomputed after training, so scoring takes one matrix multiplication per batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import (
    flatten_code_points,
    lengths_to_offsets,
    find_key_indices,
    expand_ranges,
    with_computed_columns,
)
from loadbay.llm.columns import text_or_empty
from loadbay.llm.training import nystrom_basis, sample_per_class
from loadbay.scratch import materialize

UNDETERMINED = "und"
PASSAGE_LENGTH = 512

_MAX_NGRAM_LENGTH = 4
# Width of the hash used to identify n-grams.
_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = np.uint32(ord(" "))
_PASSAGES_PER_MATRIX = 64


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one column per language, one row per sorted n-gram and a final row of zeros.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 1000,
    n_landmarks: int = 256,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a language classifier on a sample of up to ``texts_per_language`` full texts per language.

    Landmarks are the middle passages of ``n_landmarks`` texts, split evenly across languages. IDs
    are used only for sampling. Rows with no language or no letters are ignored, and duplicate rows
    count once. Without usable training data, the model has no languages. Only the landmarks and
    the sample's kernel values are collected to the driver.
    """
    labelled_df = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text).alias("text"),
        F.col(language).cast("string").alias("language"),
    )
    sampled_df = sample_per_class(labelled_df, "language", texts_per_language)
    training_df = materialize(sampled_df).filter(F.col("text").rlike(r"\p{L}"))
    start = F.greatest((F.length("text") - PASSAGE_LENGTH) / 2, F.lit(1)).cast("int")
    middle_passage = F.substr("text", start, F.lit(PASSAGE_LENGTH - 1))
    passages_df = training_df.withColumn("text", middle_passage)
    landmark_table = (
        passages_df.orderBy("rank", "language").limit(n_landmarks).toArrow()
    )
    if not len(landmark_table):
        return LanguageModel((), np.zeros(0, np.int32), np.zeros((1, 0), np.float32))

    landmarks = _Landmarks(landmark_table["text"].combine_chunks())
    repartitioned_df = training_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "rank"
    )
    kernel_df = with_computed_columns(
        repartitioned_df, F.col("text"), "kernel ARRAY<FLOAT>", landmarks.kernel_rows
    )
    kernel_table = kernel_df.select("language", "rank", "kernel").toArrow()
    kernel_table = kernel_table.sort_by(
        [("language", "ascending"), ("rank", "ascending")]
    )

    landmark_vectors = landmarks.rows(slice(None))
    basis = nystrom_basis((landmark_vectors.T @ landmark_vectors).astype(np.float64))
    features = (
        pc.list_flatten(kernel_table["kernel"])
        .to_numpy()
        .reshape(len(kernel_table), -1)
        @ basis
    )
    classes = kernel_table["language"].combine_chunks().dictionary_encode()
    targets = np.eye(len(classes.dictionary))[classes.indices.to_numpy()]
    penalty = ridge * np.eye(basis.shape[1])
    coefficients = basis @ np.linalg.solve(
        features.T @ features + penalty, features.T @ targets
    )
    weights = landmark_vectors @ coefficients.astype(np.float32)
    return LanguageModel(
        tuple(classes.dictionary.to_pylist()), landmarks.grams, weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Classify each full text independently, adding ``lang_pred`` and a ``score`` in [0, 1].

    The score is the highest regression output, and ties go to the language that sorts first. Null
    texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no
    languages. No shuffle is needed. Duplicate rows are preserved, empty input returns an empty
    DataFrame, and existing columns with the output names are replaced.
    """

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        labels = np.array([*model.languages, UNDETERMINED], object)
        if not model.languages:
            return labels.repeat(len(texts)), np.zeros(len(texts))
        scores = _Passages(texts).mean_products(
            model.grams, lambda indices: model.weights[indices]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, scores.argmax(axis=1), -1)
        return labels[label_indices], scores.max(axis=1).clip(0, 1) * has_letter

    schema = "lang_pred STRING, score DOUBLE"
    return with_computed_columns(docs, text_or_empty(text), schema, predict)


class _Passages:
    """Lowercased texts, each split into equal-length passages. ASCII non-letters become spaces."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).cast(pa.string())
        padding = " " * (_MAX_NGRAM_LENGTH - 1)
        codes, offsets = flatten_code_points(
            pc.binary_join_element_wise(" ", lowercased, padding, "")
        )
        is_letter = (codes > 127) | ((codes >= ord("a")) & (codes <= ord("z")))
        self._codes = np.where(is_letter, codes, _SPACE_CODE_POINT)

        # An n-gram belongs to the passage it starts in. No n-gram starts in the trailing padding.
        lengths = np.diff(offsets) - len(padding)
        passage_counts = -(-lengths // PASSAGE_LENGTH)
        self._texts = text_indices = np.repeat(np.arange(len(texts)), passage_counts)
        ordinals = expand_ranges(np.zeros_like(passage_counts), passage_counts)
        starts, ends = (
            n * lengths[text_indices] // passage_counts[text_indices]
            for n in (ordinals, ordinals + 1)
        )
        self._starts = offsets[text_indices] + starts
        self._lengths = ends - starts

    def presence(self, batch: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage-by-n-gram presence matrix, sorted n-grams and letters per passage."""
        lengths = self._lengths[batch]
        positions = expand_ranges(self._starts[batch], lengths)
        hashes = np.empty((_MAX_NGRAM_LENGTH, len(positions)), np.intp)
        hash_state = np.uint32(0)
        for offset in range(_MAX_NGRAM_LENGTH):
            hash_state = (
                hash_state + self._codes[offset:][positions]
            ) * _HASH_MULTIPLIER
            hashes[offset] = hash_state >> (32 - _NGRAM_HASH_BITS)

        is_seen = np.zeros(1 << _NGRAM_HASH_BITS, bool)
        column_by_hash = np.empty(1 << _NGRAM_HASH_BITS, np.int32)
        is_seen[hashes] = True
        ngrams = np.flatnonzero(is_seen).astype(np.int32)
        column_by_hash[ngrams] = np.arange(len(ngrams))
        matrix = np.zeros((len(lengths), len(ngrams)), np.float32)
        row_starts = np.repeat(np.arange(len(lengths)) * len(ngrams), lengths)
        matrix.ravel()[row_starts + column_by_hash[hashes]] = 1
        letter_counts = np.add.reduceat(
            self._codes[positions] != _SPACE_CODE_POINT,
            lengths_to_offsets(lengths)[:-1],
        )
        return matrix, ngrams, letter_counts

    def mean_products(
        self,
        vocabulary: np.ndarray,
        get_matrix_rows: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Multiply the unit presence vectors by a matrix with one row per vocabulary n-gram.

        Returns the mean over each text's passages, weighted by letter count.
        """
        n_texts = self._texts[-1] + 1
        n_outputs = get_matrix_rows(np.zeros(1, int)).shape[1]
        sums = np.zeros((n_texts, n_outputs))
        letter_totals = np.zeros(n_texts)
        for batch_start in range(0, len(self._texts), _PASSAGES_PER_MATRIX):
            batch = slice(batch_start, batch_start + _PASSAGES_PER_MATRIX)
            matrix, ngrams, letter_counts = self.presence(batch)
            products = matrix @ get_matrix_rows(find_key_indices(vocabulary, ngrams))
            norms = np.sqrt(matrix @ np.ones(len(ngrams), np.float32))
            np.add.at(
                sums, self._texts[batch], products * (letter_counts / norms)[:, None]
            )
            np.add.at(letter_totals, self._texts[batch], letter_counts)
        return sums / np.maximum(letter_totals, 1)[:, None]


class _Landmarks:
    """Bit-packed unit presence vectors of the landmarks: one row per n-gram plus a row of zeros."""

    def __init__(self, passages: pa.Array):
        matrix, self.grams, _ = _Passages(passages).presence(slice(None))
        self._scales = 1 / np.sqrt(matrix.sum(axis=1))
        self._bits = np.pad(np.packbits(matrix > 0, axis=0).T, ((0, 1), (0, 0))).copy()

    def rows(self, indices: np.ndarray | slice) -> np.ndarray:
        return (
            np.unpackbits(self._bits[indices], axis=1, count=len(self._scales))
            * self._scales
        )

    def kernel_rows(self, texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            list(
                _Passages(texts).mean_products(self.grams, self.rows).astype(np.float32)
            )
        ]
