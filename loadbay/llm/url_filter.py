"""URL filtering using site rules first, then a weighted term blocklist.

A single Aho-Corasick pass finds all blocklist terms in a batch of URLs. A match counts only if it
is not adjacent to a letter, so ``sex`` matches ``/sex-cams`` but not ``/sussex``. One strict term
blocks a URL. Soft terms also have benign uses, so several distinct ones are required.
"""

import string
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.batches import with_computed_columns
from loadbay.llm.columns import text_or_empty

# Terms where a single match identifies an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "gangbang",
    "hentai",
    "keygen",
    "livesex",
    "milf",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "sexcams",
    "warez",
    "xxx",
)

# Terms used by both unwanted and legitimate sites. Higher weights are rarer on legitimate sites.
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.0,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "blackjack": 1.5,
    "bonus": 0.5,
    "cams": 1.0,
    "casino": 1.5,
    "cheap": 0.5,
    "cialis": 1.5,
    "click": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "erotic": 1.5,
    "escort": 1.5,
    "farm": 0.5,
    "fetish": 1.5,
    "free": 0.5,
    "gambling": 1.5,
    "hot": 0.5,
    "jackpot": 1.5,
    "loans": 1.0,
    "lottery": 1.0,
    "naked": 1.0,
    "nude": 1.5,
    "payday": 1.0,
    "pharmacy": 1.0,
    "pills": 1.5,
    "poker": 1.5,
    "replica": 1.0,
    "roulette": 1.5,
    "sex": 1.5,
    "sexy": 1.5,
    "slots": 1.0,
    "spam": 1.5,
    "torrent": 1.5,
    "track": 1.0,
    "viagra": 1.5,
    "webcam": 1.0,
    "win": 0.5,
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TERM_MATCH_SCHEMA = (
    "strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, soft_weight DOUBLE"
)


class SiteRule(NamedTuple):
    """The ``verdict``, allow or block, for a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """Blocked terms. Soft matches must reach both ``min_soft_terms`` and ``min_soft_weight``."""

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, matched terms and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The longest matching rule takes
    precedence, with ties broken by rule order. If no rule matches, the blocklist is applied to the
    full URL, percent-decoded and lowercased. Distinct matches are returned in ``strict_terms`` and
    ``soft_terms``, with the soft terms' total weight in ``soft_weight``.

    A URL that is null or has no ``://`` gets an empty host and path. Null and empty URLs are
    allowed. Rows are classified independently without a shuffle, so duplicates are preserved and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("a rule needs a host and the verdict allow or block")
    url = text_or_empty(url_column)
    find_terms = partial(_find_terms, automaton=_build_automaton(vocabulary))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = with_computed_columns(
        pages, url, _TERM_MATCH_SCHEMA, find_terms
    ).withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )

    meets_min_terms = F.size("soft_terms") >= vocabulary.min_soft_terms
    meets_min_weight = F.col("soft_weight") >= vocabulary.min_soft_weight
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_min_terms & meets_min_weight, "block"
    )
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(rule["verdict"], term_verdict, F.lit("allow"))
    return parsed_df.withColumns({"rule": rule["name"], "verdict": verdict})


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(
            path
        )
        decision = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(is_match, decision))
    return F.coalesce(*cases, F.lit(None).cast("STRUCT<name STRING, verdict STRING>"))


def _build_automaton(vocabulary: TermBlocklist) -> ahocorasick.Automaton:
    """Build an automaton mapping each term to ``(term, weight)``. Strict terms have weight None."""
    automaton = ahocorasick.Automaton()
    for term, weight in {**vocabulary.soft, **dict.fromkeys(vocabulary.strict)}.items():
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def _find_terms(
    urls: pa.Array, automaton: ahocorasick.Automaton
) -> tuple[list, list, np.ndarray]:
    normalized = [unquote(url).lower() for url in urls.to_pylist()]
    text = "\n".join(["", *normalized, ""])
    end_offsets = np.cumsum([len(url) + 1 for url in normalized])
    matches_by_row = defaultdict(dict)
    for match_end, (term, weight) in automaton.iter(text) if len(automaton) else ():
        if (
            not text[match_end - len(term)].isalpha()
            and not text[match_end + 1].isalpha()
        ):
            matches_by_row[end_offsets.searchsorted(match_end)][term] = weight

    strict = [()] * len(normalized)
    soft = [()] * len(normalized)
    weights = np.zeros(len(normalized))
    for row, terms in matches_by_row.items():
        strict[row] = sorted(term for term, weight in terms.items() if weight is None)
        soft[row] = sorted(terms.keys() - strict[row])
        weights[row] = sum(terms[term] for term in soft[row])
    return strict, soft, weights
