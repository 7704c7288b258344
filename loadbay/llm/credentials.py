"""Detect and redact secrets, including multi-part credentials.

Each match is a credential part with a role: identifier, secret or endpoint. Strong matches are
always reported. Weak matches, such as a username or a random-looking string, are reported only if
a complementary part is nearby in the same scope: an identifier or endpoint needs a secret, and a
secret needs an identifier or endpoint.

A scope is a block of lines delimited by blank lines. Scopes never cross documents, so the interval
join runs inside the task that reads the document and needs no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import with_computed_columns
from loadbay.llm.columns import text_or_empty, temp_column_name

MAX_PART_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule whose last group captures the part. Patterns must work in ``re`` and RE2."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&<>\[\]]+)"""
_URI_SCHEME_PATTERN = (
    "amqps?|ftp|ldaps?|mongodb|mongodb[+]srv|mysql|postgres|postgresql|rediss?|smtp|ssh"
)

STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    CredentialRule("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})"),
    CredentialRule("hex", SECRET, "([0-9a-f]{24,})"),
)
WEAK_RULES = (
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|_?id)?|login|account|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialRule("account", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b"),
    CredentialRule("account", IDENTIFIER, r"://([^\s:/@\[\]]+):[^\s/@]+@"),
    CredentialRule(
        "passphrase",
        SECRET,
        rf"(?:\b|_)(?i:pass(?:word|wd|phrase)?|pwd|pin|(?:access|secret)_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialRule("passphrase", SECRET, r"://[^\s:/@]*:([^\s/@\[\]]+)@"),
    CredentialRule("random", SECRET, "([A-Za-z0-9+/_-]{32,}={0,2})"),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"(?:{_URI_SCHEME_PATTERN})://(?:[^\s/@]*@)?([\w.-]+(?::\d+)?)",
    ),
    CredentialRule("endpoint", ENDPOINT, r"://[^\s:/@]*:[^\s/@]+@([\w.-]+(?::\d+)?)"),
)
STRONG_KINDS = tuple(rule.kind for rule in STRONG_RULES)

_RULES = (*STRONG_RULES, *WEAK_RULES)
_PATTERNS = tuple(re.compile(rule.pattern, re.ASCII) for rule in _RULES)
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    max_distance: int = MAX_PART_DISTANCE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``, the ``kind``, ``start`` and ``end`` of each reported part.

    Offsets are zero-based, in code points, and end-exclusive. Each rule finds its leftmost
    non-overlapping matches. Spans are sorted by start, then by rule order. Strong spans may
    overlap, but a weak span is dropped if another span covers it.

    For an assignment, the span covers only the value. ``whole_matches`` reports the same parts but
    extends strong spans to the full match: ``token=abcdef`` rather than ``abcdef``.

    Texts are scanned in full, and null or empty texts have no spans. Duplicate rows are preserved,
    and empty input returns an empty DataFrame.
    """

    def find_batch_spans(texts: pa.Array) -> list[list]:
        spans_by_row = [()] * len(texts)
        for row_index, _, spans in _scan(texts, max_distance, whole_matches):
            spans_by_row[row_index] = spans
        return [spans_by_row]

    schema = "secrets ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"
    return with_computed_columns(docs, text_or_empty(text), schema, find_batch_spans)


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    max_distance: int = MAX_PART_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans reported by ``find_secrets`` with a placeholder.

    All rows are preserved. Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        redacted_texts = [None] * len(texts)
        for row_index, value, spans in _scan(texts, max_distance):
            redacted_texts[row_index] = _redact(value, spans, placeholder)
        return [redacted_texts]

    redacted_column = temp_column_name()
    redacted_df = with_computed_columns(
        docs, text_or_empty(text), f"{redacted_column} STRING", redact_batch
    )
    return redacted_df.withColumn(text, F.coalesce(redacted_column, text)).drop(
        redacted_column
    )


def _scan(
    texts: pa.Array, max_distance: int, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans for each text with at least one reported span.

    RE2 prefilters texts and rules in linear time, so few texts need to be searched in Python.
    """
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(rule.pattern for rule in _RULES))
    )
    candidates = texts.take(row_indices)
    rule_masks = [
        pc.match_substring_regex(candidates, rule.pattern).to_pylist()
        for rule in _RULES
    ]
    for row_index, text, *rule_hits in zip(
        row_indices.to_pylist(), candidates.to_pylist(), *rule_masks, strict=True
    ):
        parts = sorted(
            part
            for rule_index in np.flatnonzero(rule_hits)
            for part in _find_rule_matches(text, rule_index)
        )
        if parts and (
            spans := _select_reported_spans(
                text, np.array(parts), max_distance, whole_matches
            )
        ):
            yield row_index, text, spans


def _find_rule_matches(
    text: str, rule_index: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, rule_index, end, match_start)`` for each part matched by one rule."""
    rule = _RULES[rule_index]
    for match in _PATTERNS[rule_index].finditer(text):
        start, end = match.span(match.lastindex)
        if end - start >= rule.min_length and (
            rule.kind != "random" or _looks_like_generated_key(match[0])
        ):
            yield start, rule_index, end, match.start()


def _looks_like_generated_key(value: str) -> bool:
    """Check for the digits and mixed case that distinguish a generated key from a path."""
    upper_count = sum(map(str.isupper, value))
    lower_count = sum(map(str.islower, value))
    return 5 * min(upper_count, lower_count) >= len(value) and any(
        map(str.isdigit, value)
    )


def _select_reported_spans(
    text: str, parts: np.ndarray, max_distance: int, whole_matches: bool
) -> list[Span]:
    starts, rule_indices, ends, _ = parts.T
    # Offset each scope by more than max_distance so a single interval join handles all scopes.
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    scope_offsets = np.searchsorted(scope_ends, starts) * (max_distance + 1)
    intervals = np.stack([starts + scope_offsets, ends + scope_offsets], axis=1)
    is_secret = np.array([rule.role == SECRET for rule in _RULES])[rule_indices]
    linked_mask = np.where(
        is_secret,
        _has_nearby_interval(intervals, intervals[~is_secret], max_distance),
        _has_nearby_interval(intervals, intervals[is_secret], max_distance),
    )

    spans, covered_end = [], 0
    for (start, rule_index, end, match_start), is_linked in zip(
        parts.tolist(), linked_mask, strict=True
    ):
        is_strong = rule_index < len(STRONG_RULES)
        if is_strong or is_linked and end > covered_end:
            spans.append(
                (match_start if is_strong and whole_matches else start, rule_index, end)
            )
            covered_end = max(covered_end, end)
    return [
        Span(_RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(spans)
    ]


def _has_nearby_interval(
    intervals: np.ndarray, others: np.ndarray, max_distance: int
) -> np.ndarray:
    """Flag intervals that one of ``others`` precedes or follows by at most ``max_distance``."""
    (starts, ends), (other_starts, other_ends) = intervals.T, np.sort(others, axis=0).T
    n_before = other_ends.searchsorted(starts, "right") - other_ends.searchsorted(
        starts - max_distance
    )
    n_after = other_starts.searchsorted(
        ends + max_distance, "right"
    ) - other_starts.searchsorted(ends)
    return n_before + n_after > 0


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments += [text[position : span.start], placeholder]
        position = max(position, span.end)
    return "".join([*segments, text[position:]])
