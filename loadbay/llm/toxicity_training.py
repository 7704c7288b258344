"""Training of the toxicity SVM on labelled sentences.

Labels may apply to single sentences or whole documents. Every sentence of a clean text is
treated as clean. In a toxic text, only the sentences with the most discriminative words are
treated as toxic, since most of the text is usually benign.

Each sentence is a bag of words, as in multiple-instance learning (Andrews, Tsochantaridis and
Hofmann, NIPS 2002): the most discriminative word of a toxic sentence (its witness) must be
classified as toxic, and every word of a clean sentence as clean. The SVM is trained on Nystrom
features over several rounds of hard negative mining.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty
from loadbay.llm.subsequence_kernel import compute_primal_weights, kernel_matrix
from loadbay.llm.toxicity import (
    BIAS,
    MIN_MARGIN,
    ToxicityModel,
    WordOccurrences,
    logistic,
    tokenize_words,
    deobfuscated_margins,
    word_margins,
)
from loadbay.llm.training import nystrom_basis, sample_per_class

_SENTENCE_END = r"[.!?]\s|\n"
_TOXIC_SENTENCES_PER_TEXT = 4
_MIN_RELATIVE_EVIDENCE = 0.15

# A word is discriminative if it or a stem is confidently this many times as frequent in toxic texts.
_EVIDENCE_RATIO_THRESHOLD = 4.0
_STEM_LENGTHS = range(4, 9)

_TRAINING_ROUNDS = 3
_CLEAN_WORDS_PER_ROUND = 1000
_SVM_COST = 10.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    texts_per_class: int = 3000,
    bytes_per_class: int = 6_000_000,
    num_landmarks: int = 512,
) -> ToxicityModel:
    """Fit a model on the texts that ``labels`` marks as 1 (toxic) or 0 (clean).

    Training uses a sample of whole texts: at most ``texts_per_class`` per class, capped at
    ``bytes_per_class`` in total and a tenth of that per text. It runs in a single task, and only
    the model is collected. Other label values, null ids and labels without a text are ignored,
    and texts are deduplicated. If no word separates the classes, for example when one class is
    missing, the model classifies nothing as toxic.
    """
    int_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")
    )
    sampled_labels = sample_per_class(
        int_labels.filter(F.col("toxic").isin(0, 1)), "toxic", texts_per_class
    )
    size_bytes = F.octet_length("text")
    sample = (
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("toxic", "class_rows", text_or_empty("text").alias("text"))
        .agg(F.min("rank").alias("rank"))
        .filter(size_bytes <= bytes_per_class // 10)
        .withColumn(
            "bytes",
            F.sum(size_bytes).over(Window.partitionBy("toxic").orderBy("rank", "text")),
        )
        .filter(F.col("bytes") <= bytes_per_class)
    )

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("toxic", "bytes", "rank")]
        )
        is_toxic = table["toxic"].to_numpy() == 1
        class_sizes = table["class_rows"].to_numpy()
        model = _fit(
            table["text"].combine_chunks(), is_toxic, class_sizes, num_landmarks
        )
        # The Python worker is reused and would otherwise retain the memory used for training.
        pa.default_memory_pool().release_unused()
        return pa.Table.from_pylist(
            [vars(model) | {"weights": model.weights.tobytes()}]
        )

    schema = "weights BINARY, slope DOUBLE, intercept DOUBLE"
    model_rows = (
        sample.withColumn("all", F.lit(0))
        .groupBy("all")
        .applyInArrow(fit, schema)
        .collect()
    )
    if not model_rows:
        return _constant_model()
    weights, slope, intercept = model_rows[0]
    return ToxicityModel(np.frombuffer(weights, np.float32), slope, intercept)


def _constant_model() -> ToxicityModel:
    """Return a fallback model that gives every text the same score, below 0.01."""
    return ToxicityModel(
        compute_primal_weights(pa.array([], pa.string()), np.zeros(0)), 0.0, -5.0
    )


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, class_sizes: np.ndarray, num_landmarks: int
) -> ToxicityModel:
    sentences = pc.split_pattern_regex(texts, _SENTENCE_END)
    sentence_to_text = pc.list_parent_indices(sentences).to_numpy()
    words = tokenize_words(sentences.flatten())
    toxic_counts, clean_counts = _document_frequencies(
        words, sentence_to_text, is_toxic
    )
    # More texts produce more spurious associations, so widen the confidence interval accordingly.
    z = np.log1p(is_toxic.sum()) / 2
    evidence = _compute_word_evidence(words.vocabulary, toxic_counts, clean_counts, z)
    witnesses = _select_witness_words(words, sentence_to_text, is_toxic, evidence)
    if not len(witnesses):
        return _constant_model()

    witness_counts = np.zeros(len(words.vocabulary))
    witness_counts[witnesses] = toxic_counts[witnesses]
    weights, margins = _train_svm(
        words.vocabulary, witness_counts, clean_counts, num_landmarks
    )
    max_margins = np.full(len(texts), MIN_MARGIN)
    np.maximum.at(max_margins, sentence_to_text[words.texts], margins[words.entries])
    return ToxicityModel(
        weights, *_fit_platt_scaling(max_margins, is_toxic, class_sizes)
    )


def _document_frequencies(
    words: WordOccurrences, sentence_to_text: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency in toxic texts and in clean texts."""
    pairs = np.sort(sentence_to_text[words.texts] << 32 | words.entries)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    word_indices = pairs & 0xFFFFFFFF
    toxic_mask = is_toxic[pairs >> 32]
    vocab_size = len(words.vocabulary)
    return np.bincount(word_indices[toxic_mask], minlength=vocab_size), np.bincount(
        word_indices[~toxic_mask], minlength=vocab_size
    )


def _compute_word_evidence(
    vocabulary: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray, z: float
) -> np.ndarray:
    """Return a lower confidence bound on the toxic-to-clean odds ratio of each word or its stems.

    Stems pool the variants of an insult, which may be too rare to be significant individually.
    """
    if not toxic_counts.any() or not clean_counts.any():
        return np.zeros(len(vocabulary))
    baseline_odds = toxic_counts.sum() / clean_counts.sum()
    odds = _wilson_lower_odds(toxic_counts, clean_counts, z)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        stems = stems.indices.to_numpy()
        stem_odds = _wilson_lower_odds(
            np.bincount(stems, toxic_counts), np.bincount(stems, clean_counts), z
        )
        odds = np.maximum(odds, stem_odds[stems])
    return (
        odds
        / baseline_odds
        * (toxic_counts >= _EVIDENCE_RATIO_THRESHOLD * baseline_odds * clean_counts)
    )


def _wilson_lower_odds(
    successes: np.ndarray, failures: np.ndarray, z: float
) -> np.ndarray:
    """Return the odds at the lower bound of the Wilson score interval for z-score ``z``."""
    total = successes + failures
    lower_bound = (
        successes + z**2 / 2 - z * np.sqrt(successes * failures / total + z**2 / 4)
    ) / (total + z**2)
    return lower_bound / (1 - lower_bound)


def _select_witness_words(
    words: WordOccurrences,
    sentence_to_text: np.ndarray,
    is_toxic: np.ndarray,
    evidence: np.ndarray,
) -> np.ndarray:
    """Select the toxic sentences and return the vocabulary index of each one's witness.

    Only a text's top few sentences count, excluding any with far weaker evidence than the best.
    Otherwise rare words that occur in toxic texts by chance or through near duplicates would be
    mislabelled as insults.
    """
    text_indices = sentence_to_text[words.texts]
    occurrence_evidence = evidence[words.entries]
    thresholds = np.where(is_toxic, _EVIDENCE_RATIO_THRESHOLD, np.inf)
    np.maximum.at(
        thresholds, text_indices, occurrence_evidence * _MIN_RELATIVE_EVIDENCE
    )
    is_discriminative = occurrence_evidence >= thresholds[text_indices]
    sentence_indices = words.texts[is_discriminative]
    word_indices = words.entries[is_discriminative]
    top_indices = _top_k_per_group(sentence_indices, evidence[word_indices], 1)
    sentence_indices = sentence_indices[top_indices]
    word_indices = word_indices[top_indices]
    return word_indices[
        _top_k_per_group(
            sentence_to_text[sentence_indices],
            evidence[word_indices],
            _TOXIC_SENTENCES_PER_TEXT,
        )
    ]


def _top_k_per_group(groups: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    order = np.lexsort((-values, groups))
    ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return order[ranks < k]


def _top_k(indices: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _train_svm(
    vocabulary: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    num_landmarks: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the SVM and return its subsequence weights and the margin of each vocabulary word."""
    toxic = np.flatnonzero(toxic_counts)
    clean = np.flatnonzero(clean_counts)
    clean_only = np.setdiff1d(clean, toxic)
    toxic_landmarks = _top_k(toxic, toxic_counts, num_landmarks // 2)
    # There is no model yet, so seed the hard negatives by similarity to the witnesses.
    similarity_weights = compute_primal_weights(
        vocabulary.take(toxic), np.ones(len(toxic))
    )
    margins = word_margins(vocabulary, similarity_weights, least=BIAS + 0.15)
    similar_indices = np.flatnonzero(margins > margins.min())
    hard_negatives = np.intersect1d(clean, toxic)
    for _ in range(_TRAINING_ROUNDS):
        candidates = np.setdiff1d(clean_only, hard_negatives, assume_unique=True)
        hard_negatives = np.append(
            hard_negatives, _top_k(candidates, margins, _CLEAN_WORDS_PER_ROUND)
        )
        clean_landmarks = _top_k(
            clean_only, margins, num_landmarks - len(toxic_landmarks)
        )
        landmarks = vocabulary.take(np.append(toxic_landmarks, clean_landmarks))
        basis = nystrom_basis(kernel_matrix(landmarks, landmarks))
        features = (
            kernel_matrix(vocabulary.take(np.append(toxic, hard_negatives)), landmarks)
            @ basis
        )
        labels = np.repeat([1.0, -1.0], [len(toxic), len(hard_negatives)])
        costs = _SVM_COST * np.append(toxic_counts[toxic], clean_counts[hard_negatives])
        weights = compute_primal_weights(
            landmarks, basis @ solve_svm(features, labels, costs)
        )
        margins[similar_indices] = word_margins(
            vocabulary.take(similar_indices), weights, least=BIAS + 0.05
        )
    return weights, deobfuscated_margins(vocabulary, weights)


def solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised squared hinge loss.

    Uses the finite Newton method (Keerthi and DeCoste, JMLR 2005) with a fixed bias.
    """

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights + BIAS), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        is_support = slack(weights) > 0
        weighted_features = features[is_support].T * costs[is_support]
        hessian = weighted_features @ features[is_support] + np.eye(len(weights))
        newton_weights = np.linalg.solve(
            hessian, weighted_features @ (labels[is_support] - BIAS)
        )
        next_weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(12)), key=loss
        )
        if loss(next_weights) > (1 - 1e-4) * loss(weights):
            return next_weights
        weights = next_weights
    return weights


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, weighting each class by its size before sampling."""
    sample_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.where(is_toxic, sample_sizes + 1, 1) / (sample_sizes + 2)
    sample_weights = class_sizes / sample_sizes
    sample_weights /= sample_weights.mean()
    inputs = np.stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(30):
        scores = logistic(params @ inputs)
        hessian = (
            inputs * sample_weights * scores * (1 - scores)
        ) @ inputs.T + 1e-3 * np.eye(2)
        params -= np.linalg.solve(
            hessian, inputs @ (sample_weights * (scores - targets)) + 1e-3 * params
        )
    return float(params[0]), float(params[1])
