import hashlib
import os
import random
import string
import struct
import sys

import pytest
from tokenizers import Tokenizer

from loadbay.llm import queries
from loadbay.llm.bpe import decode_ids, load_vocabulary
from tests.support import assert_rows, make_df

TEXT_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "'d",
        "'m",
        "'t",
        "'S",
        "r",
        "l",
        "e",
        "the",
        "aaa",
        "ing",
    ),
    *(" ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x85", "\x1c", "​", "\0"),
    *("0", "000", "½", "٣", ".", "...", "=", "-", "é", "é", "漢", "\N{STEAMING BOWL}"),
    *("<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def test_character_classes_match_reference_tokenizer(vocabulary, library):
    # Characters of one class form a single pre-token, so any misclassified character splits it.
    code_points = [
        c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and c != 32
    ]
    classes = vocabulary.character_classes.tolist()
    for char_class in set(classes):
        text = "".join(chr(code) for code in code_points if classes[code] == char_class)
        pre_tokens = library.pre_tokenizer.pre_tokenize_str(text)
        assert [hex(ord(text[start])) for _, (start, _) in pre_tokens[1:]] == []


def test_decoding_random_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(2000)
    ]
    rows = [(ids, struct.pack(f"<{len(ids)}I", *ids)) for ids in id_sequences]
    encoded = make_df(
        spark, [*rows, (None, None), ([None, -1], b"")], "a ARRAY<INT>, b BINARY"
    )
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", ""]
    for column in encoded.columns:
        assert_rows(
            decode_ids(encoded, vocabulary, column).select("decoded"),
            zip(expected_texts),
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
