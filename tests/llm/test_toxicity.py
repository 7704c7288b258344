"""The toxic examples in this module are synthetic test data."""

import math
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import queries
from loadbay.llm import subsequence_kernel as kernel
from loadbay.llm.toxicity import THRESHOLD, score_toxicity
from loadbay.llm.toxicity_training import solve_svm

INSULTS = ("nincompoop", "blockhead", "dimwit")
WORDS = ["a", "é漢", "idiot", "idxiot", "iidiot", "hahahaha", "patriot", "ab" * 9]


def subsequences(word):
    padded_word, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded_word)), kernel.SUBSEQUENCE_LENGTH):
        gaps = [b - a - 1 for a, b in pairwise(indices)]
        if max(gaps) <= kernel.MAX_GAP:
            weights["".join(padded_word[i] for i in indices)] += kernel.DECAY ** sum(
                gaps
            )
    return {
        key: value / math.hypot(*weights.values()) for key, value in weights.items()
    }


def test_kernel_matches_brute_force_subsequence_enumeration():
    vectors = list(map(subsequences, WORDS))
    words = pa.array(WORDS)
    expected = np.array(
        [[sum(a[k] * b.get(k, 0) for k in a) for b in vectors] for a in vectors]
    )
    assert kernel.kernel_matrix(words, words) == pytest.approx(expected)
    coefficients = np.linspace(-0.3, 1, len(WORDS))
    sums = kernel.kernel_sums(
        words, kernel.compute_primal_weights(words, coefficients), floor=0.4
    )
    assert sums == pytest.approx(np.maximum(expected @ coefficients, 0.4), abs=1e-5)


def test_svm_solver_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 10))
    costs = rng.uniform(1, 5, 300)
    labels = np.sign(features[:, 0] + rng.normal(-0.5, 0.3, 300))
    weights = solve_svm(features, labels, costs)
    slack = np.maximum(1 - labels * (features @ weights - 1), 0)
    assert weights == pytest.approx((costs * slack * labels) @ features, abs=0.05)
