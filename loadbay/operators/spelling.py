"""Connect words at edit distance 1 without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.scratch import materialize

# A string's digest consists of one 64-bit hash per seed.
_HASH_SEEDS = (1, 2)


def find_single_edit_edges(words_df: DataFrame, word_col: str) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of the distinct words' single-edit graph.

    Each word is indexed by itself and by every variant with one code point deleted. Words that
    share a variant and deletion position differ by one substitution, and each is one deletion
    from the word equal to that variant. One edge per word is enough to connect such a group,
    whose size is bounded by the alphabet size.
    """
    word_ids_df = materialize(
        words_df.select(F.monotonically_increasing_id(), word_col).toDF("id", "word")
    )
    exact_match_id = F.min(F.when(F.col("place") < 0, F.col("id"))).over(
        Window.partitionBy("rest")
    )
    min_substitution_id = F.min("id").over(Window.partitionBy("rest", "place"))
    edges_df = (
        _build_deletion_index(word_ids_df)
        .withColumn("other", exact_match_id)
        .withColumn("other", F.coalesce("other", min_substitution_id))
        .filter(F.col("id") != F.col("other"))
        .select("id", "other")
        .distinct()
    )
    word_edges_df = edges_df.join(word_ids_df.toDF("id", "a"), "id").join(
        word_ids_df.toDF("other", "b"), "other"
    )
    return word_edges_df.select("a", "b")


def _build_deletion_index(word_ids_df: DataFrame) -> DataFrame:
    """Return a digest (``rest``) per word and deleted position (``place``, -1 for no deletion).

    A digest is the XOR of the hashes of all (position, code point) pairs. A deletion shifts later
    code points left by one, so a prefix XOR gives all of a word's digests in time linear in its length.
    """
    # The "^" prefix is a placeholder that only generates the row for position -1.
    chars = F.posexplode(F.split(F.concat(F.lit("^"), "word"), "")).alias(
        "at", "letter"
    )
    chars_df = word_ids_df.select("id", chars).withColumn("place", F.col("at") - 1)
    position = F.col("place")
    word_window = Window.partitionBy("id")
    prefix_window = word_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_hash(seed: int) -> Column:
        char_hash = F.when(
            position >= 0, F.xxhash64(F.lit(seed), position, "letter")
        ).otherwise(0)
        shifted_char_hash = F.xxhash64(F.lit(seed), position - 1, "letter")
        word_hash = F.bit_xor(char_hash).over(word_window)
        shifted_word_hash = F.bit_xor(shifted_char_hash).over(word_window)
        prefix_correction = F.bit_xor(char_hash.bitwiseXOR(shifted_char_hash)).over(
            prefix_window
        )
        deletion_hash = shifted_word_hash.bitwiseXOR(prefix_correction).bitwiseXOR(
            shifted_char_hash
        )
        return F.when(position < 0, word_hash).otherwise(deletion_hash)

    return chars_df.select(
        "id", "place", F.array(*map(compute_hash, _HASH_SEEDS)).alias("rest")
    )
