"""Byte-level BPE encoding and decoding using the vocabulary from a ``tokenizer.json`` file.

Each chunk of texts is pre-tokenized into words, and the symbols of its distinct words are stored in
one flat array. Each iteration ranks adjacent pairs by binary search over the sorted pair keys and
merges the lowest-rank pair of every word at once. Fully merged words are removed from the array.
"""

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import (
    make_binary_array,
    consecutive_run_starts,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    find_key_indices,
    with_computed_columns,
)
from loadbay.llm.columns import text_or_empty

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = r"[\t-\r\x85\pZ]"

# Contraction suffixes, each pre-tokenized as a separate word with its leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class BpeVocabulary:
    """Array-backed BPE vocabulary, about the size of its source file (a few megabytes).

    ``pair_ranks`` is aligned with the sorted ``pair_keys`` and ends with a sentinel rank for pairs
    with no merge rule. ``merged_ids`` is indexed by rank, and ``token_bytes`` by token id.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.Array
    added_ids: dict[bytes, int]
    character_classes: np.ndarray


def load_vocabulary(path: str) -> BpeVocabulary:
    """Load a byte-level BPE tokenizer, rejecting settings that would change its token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    byte_chars = _bytes_to_unicode()
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    added_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
    id_to_bytes = {
        i: token.translate(byte_decoder).encode("latin-1") for token, i in vocab.items()
    }
    id_to_bytes |= {i: content for content, i in added_ids.items()}
    keys = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
    )
    order = np.argsort(keys)
    return BpeVocabulary(
        byte_ids=np.array([vocab[char] for char in byte_chars], np.int32),
        pair_keys=keys[order],
        pair_ranks=np.append(order, len(merges)).astype(np.int32),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        token_bytes=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        ),
        added_ids=added_ids,
        character_classes=_character_classes(),
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    text_col: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and the token count ``n_tokens``.

    No truncation, padding or special-token insertion is applied, but special tokens that appear
    in the text map to their ids. ``packed`` returns the ids as little-endian 32-bit integers in one
    binary value instead of an array. ``decode`` also adds the decoded text as ``decoded``.

    Null text is treated as empty and yields no ids. No shuffle is required, duplicate rows are
    preserved, empty input gives empty output, and existing columns of the same names are replaced.
    """

    def encode_chunk(texts: pa.Array) -> list:
        ids = _encode(texts, vocabulary)
        decoded = [_decode(ids, vocabulary)] if decode else []
        return [_pack(ids) if packed else ids, pc.list_value_length(ids), *decoded]

    output_ddl = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT"
    output_ddl += ", decoded STRING" if decode else ""
    return with_computed_columns(
        docs, text_or_empty(text_col), output_ddl, encode_chunk
    )


def decode_ids(
    df: DataFrame, vocabulary: BpeVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` column, replacing any existing one.

    Null input decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8, such
    as a sequence truncated mid-character, is replaced with U+FFFD.
    """

    def decode_chunk(values: pa.Array) -> list[list[str]]:
        return [
            _decode(
                values if pa.types.is_list(values.type) else _unpack(values), vocabulary
            )
        ]

    return with_computed_columns(df, F.col(ids_col), "decoded STRING", decode_chunk)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *(model.get(option) for option in options),
        *(token.get(flag) for token in config["added_tokens"] for flag in flags),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    ]


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(str(code_points, "utf-32-le", "replace").encode(), np.uint8)
    characters = make_binary_array(data, _character_offsets(data)).cast(pa.string())
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITE_SPACE),
    )
    classes = np.select(list(map(np.array, masks)), [_LETTER, _NUMBER, _SPACE], _OTHER)
    return classes.astype(np.uint8)


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def _encode(texts: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    data, text_offsets = flatten_bytes(texts)
    word_offsets = _word_offsets(texts, vocabulary)
    words = make_binary_array(data, word_offsets).dictionary_encode()
    ids = _apply_bpe_merges(words.dictionary, vocabulary).take(words.indices)
    first_word_idx = np.searchsorted(word_offsets, text_offsets)
    return pa.ListArray.from_arrays(ids.offsets.take(first_word_idx), ids.values)


def _word_offsets(texts: pa.Array, vocabulary: BpeVocabulary) -> np.ndarray:
    """Return word boundaries as byte offsets in the concatenated texts. Merges never cross them."""
    data, text_offsets = flatten_bytes(texts)
    added_spans = _added_token_spans(data, text_offsets, vocabulary)
    character_offsets = _character_offsets(data)
    is_boundary = np.zeros(len(character_offsets), bool)
    is_boundary[
        np.searchsorted(character_offsets, np.append(text_offsets, added_spans))
    ] = True
    is_word_start = _local_minimum_mask(
        flatten_code_points(texts)[0], is_boundary, vocabulary.character_classes
    )
    for start, end in np.searchsorted(character_offsets, added_spans):
        is_word_start[start + 1 : end] = False
    return character_offsets[is_word_start]


def _added_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: BpeVocabulary
) -> np.ndarray:
    longest_first = sorted(vocabulary.added_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _local_minimum_mask(
    code_points: np.ndarray, is_boundary: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return a mask of word start positions. ``is_boundary`` marks where texts start and end.

    A word is a contraction; a run of letters, of numbers or of other symbols, with one optional
    leading space; or a run of whitespace. If text follows a whitespace run, the run's last
    character starts a new word.
    """
    classes = class_lookup[code_points]
    is_whitespace = classes == _SPACE
    follows_space = code_points[:-1] == ord(" ")
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & ~follows_space
    is_word_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophe_idx = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        match_idx = apostrophe_idx
        for offset, char in enumerate(suffix, 1):
            match_idx = match_idx[~is_boundary[match_idx + offset]]
            match_idx = match_idx[code_points[match_idx + offset] == ord(char)]
        is_word_start[match_idx + 1] = False
        is_word_start[match_idx + 1 + len(suffix)] = True
    return is_word_start


def _apply_bpe_merges(words: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Apply the BPE merge rules and return the token ids for each word."""
    data, offsets = flatten_bytes(words)
    no_merge_rank = len(vocabulary.merged_ids)
    max_token_len = pc.max(pc.binary_length(vocabulary.token_bytes)).as_py()
    # Store each final token id at the position of its first byte to preserve word order.
    token_ids = np.full(len(data), -1, np.int32)
    symbols = vocabulary.byte_ids[data]
    positions = np.arange(len(data))
    lengths = np.diff(offsets)
    is_last = np.zeros(len(data), bool)
    is_last[offsets[1:] - 1] = True
    ranks = np.full(len(data), no_merge_rank, np.int32)
    stale_idx = np.arange(len(data))

    while len(symbols):
        stale_idx = stale_idx[~is_last[stale_idx]]
        keys = symbols[stale_idx].astype(np.int64) << 32 | symbols[stale_idx + 1]
        ranks[stale_idx] = vocabulary.pair_ranks[
            find_key_indices(vocabulary.pair_keys, keys)
        ]
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
        )
        is_active = min_ranks != no_merge_rank
        finished_idx = np.flatnonzero(~is_active)
        token_ids[positions[finished_idx]] = symbols[finished_idx]

        can_merge = ranks == min_ranks
        if lengths.max() > 3 * max_token_len:
            can_merge |= _find_independent_merges(symbols, ranks, max_token_len) & (
                ranks != no_merge_rank
            )
        left = _drop_overlapping_pairs(np.flatnonzero(is_active & can_merge))
        symbols[left], is_last[left] = (
            vocabulary.merged_ids[ranks[left]],
            is_last[left + 1],
        )
        ranks[left], is_active[left + 1] = -1, False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        positions = positions[active_idx]
        ranks = ranks[active_idx]
        is_last = is_last[active_idx]
        merged_idx = np.flatnonzero(ranks < 0)
        ranks[merged_idx] = no_merge_rank
        stale_idx = np.concatenate([merged_idx - 1, merged_idx])
        lengths = np.diff(np.flatnonzero(is_last), prepend=-1)

    added_tokens = pa.array(vocabulary.added_ids.keys(), words.type)
    for word_idx in pc.indices_nonzero(pc.is_in(words, added_tokens)).to_pylist():
        token_ids[offsets[word_idx] : offsets[word_idx + 1]] = -1
        token_ids[offsets[word_idx]] = vocabulary.added_ids[words[word_idx].as_py()]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_ids >= 0)[offsets], token_ids[token_ids >= 0]
    )


def _find_independent_merges(
    symbols: np.ndarray, ranks: np.ndarray, max_token_len: int
) -> np.ndarray:
    """Flag pairs that are safe to merge early, saving thousands of iterations on very long words.

    No token exceeds ``max_token_len``, so only a lower-rank pair within that distance can consume
    one of a pair's symbols. Pairs of identical symbols are excluded because their merges depend on
    where the run starts.
    """
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), max_token_len)), 1, "edge"
    )
    local_mins = np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]])
    return (ranks == local_mins.repeat(max_token_len)[: len(ranks)]) & (
        symbols != np.roll(symbols, -1)
    )


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), from the first."""
    return pair_idx[(pair_idx - consecutive_run_starts(pair_idx)) & 1 == 0]


def _decode(ids: pa.Array, vocabulary: BpeVocabulary) -> list[str]:
    unknown_id = len(vocabulary.token_bytes) - 1
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    data, token_offsets = flatten_bytes(vocabulary.token_bytes.take(flat_ids))
    first_token_idx = lengths_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    )
    texts = make_binary_array(data, token_offsets[first_token_idx])
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _pack(ids: pa.Array) -> pa.Array:
    return make_binary_array(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy() * np.int64(4)
    )


def _unpack(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed.fill_null(b""))
    if (offsets % 4).any():
        raise ValueError("packed ids take four bytes each")
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4").astype(np.int64))
