"""Queries that run each corpus operator with production settings on a full input table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import toxicity
from loadbay.llm.bpe import BpeVocabulary, encode_texts, load_vocabulary
from loadbay.llm.credentials import STRONG_KINDS, find_secrets
from loadbay.llm.language import fit_language_model, identify_languages
from loadbay.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from loadbay.llm.projection_forest import find_near_duplicate_vectors
from loadbay.llm.quality import (
    calibrate_tolerances,
    apply_quality_tolerances,
    measure_quality,
)
from loadbay.llm.simhash import find_near_duplicate_groups
from loadbay.llm.toxicity_training import fit_toxicity_model
from loadbay.llm.url_filter import SiteRule, classify_urls
from loadbay.llm.warc import read_archive, write_archive
from loadbay.scratch import materialize, new_scratch_path
from loadbay.sources.tables import dataset_path
from loadbay.storage import Storage, escape_glob

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(escape_glob(dataset_path(data_dir, name)))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_corpus_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def build_corpus_mix_config(docs: DataFrame) -> MixConfig:
    """Configure a corpus-sized word budget, cyclic source weights of 5, 2, 1 and three epochs."""
    return MixConfig(assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a temporary WARC archive and return the record metadata."""
    archive_dir = new_scratch_path(spark)
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    Storage(spark).discard_at_exit(archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and component within its label, at cosine >= 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the rule or terms that determined it."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, load_corpus_vocabulary(), packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all detected spans.

    A strong finding spans the whole match, so an assignment's span starts at its key.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, fit_corpus_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and verdict, using cutoffs calibrated per language."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = materialize(measure_quality(docs).drop("text"))
    tolerances = calibrate_tolerances(
        metrics, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_columns = ("base_failed", "kept", "worst_rule", "severity", "tolerance")
    return apply_quality_tolerances(metrics, tolerances).select(
        "doc_id", *count_columns, *verdict_columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_corpus_mix_config(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
