import random

import pytest

from loadbay.llm import queries, sql
from loadbay.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.support import assert_rows, make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_recipe(spark, weights, **settings):
    return MixConfig(
        make_df(spark, weights, "source STRING, weight DOUBLE"), **settings
    )


def test_mix_handles_duplicates_null_ids_and_unweighted_or_empty_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, " ", "blank"),
    ]
    rows += [(4, "d", "zero"), (5, "e", "unlisted")]
    weights = [("x", 1.0), ("blank", 9.0), ("zero", 0.0)]
    config = make_recipe(spark, weights, budget_share=9, max_epochs=2)
    assert_rows(
        plan_mix(make_df(spark, rows, DOCS_SCHEMA), config).select(
            "doc_id", "target", "taken"
        ),
        [
            (1, 10, 4),
            (1, 10, 4),
            (None, 10, 2),
            (2, 10, 0),
            (3, 0, 0),
            (4, 0, 0),
            (5, 0, 0),
        ],
    )
    assert_rows(mix_documents(make_df(spark, rows, DOCS_SCHEMA), config), rows[:3] * 2)
