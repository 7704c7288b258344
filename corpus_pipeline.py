"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized as Parquet on shared storage and read by the next stage, so losing an executor only
recomputes part of one stage. All stages except the last preserve their input columns.
Every stage handles nulls in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.bpe import encode_texts
from loadbay.llm.columns import text_or_empty, temp_column_name
from loadbay.llm.credentials import redact_secrets
from loadbay.llm.mixing import mix_documents
from loadbay.llm.queries import (
    build_corpus_mix_config,
    fit_corpus_toxicity_model,
    load_corpus_vocabulary,
    read_corpus_table,
)
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.llm.toxicity import drop_toxic
from loadbay.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text is scored as empty."""
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_hash_col = temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_hash_col, F.xxhash64("text")))
    is_unchanged = F.xxhash64("text") == F.col(original_hash_col)
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights. Drop those with no words."""
    return mix_documents(docs, build_corpus_mix_config(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null text has no ids."""
    encoded_df = encode_texts(docs, load_corpus_vocabulary(), decode=True)
    round_trip = (F.col("decoded") == text_or_empty("text")).alias("round_trip")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
