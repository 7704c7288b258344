import math
import random

import pytest
from pyspark.sql import functions as F

from loadbay.llm import queries, sql
from loadbay.llm.quality import binomial_cdf
from tests.support import make_df, collect_rows

METRICS_SCHEMA = (
    "doc_id BIGINT, lang STRING, text_hash BIGINT, severity DOUBLE, base_failed BOOLEAN"
)
METHOD_COLUMNS = ("kept", "worst_rule", "severity", "tolerance")


def test_binomial_cdf_is_accurate_for_small_and_large_holdouts(spark):
    def compute_exact_cdf(max_successes, n):
        log_terms = (
            math.lgamma(n + 1)
            - math.lgamma(k + 1)
            - math.lgamma(n - k + 1)
            + k * math.log(1 / 19)
            for k in range(max_successes + 1)
        )
        return sum(math.exp(log_term + n * math.log(0.95)) for log_term in log_terms)

    cases = [
        (0, 0),
        (0, 59),
        (3, 200),
        (5, 5),
        (4096, 85_000),
        (9000, 200_000),
        (9900, 200_000),
    ]
    cdf = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    cdf_df = make_df(spark, cases, "k BIGINT, n BIGINT").select(cdf)
    assert [p for (p,) in collect_rows(cdf_df)] == pytest.approx(
        [compute_exact_cdf(*c) for c in cases], 1e-6, 0
    )
