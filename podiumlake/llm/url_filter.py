"""URL filtering with a bit-parallel wildcard automaton (Shift-And; Baeza-Yates and Gonnet, 1992).

Each rule character maps to one bit of a state vector that spans as many 64-bit words as needed. Each URL
character advances all rules at once with a shift and two masks, so matching is linear in the URL length
regardless of wildcards. The job is a single map over the rows, with no shuffle.

Rules match against the *canonical* URL: a dot, the host, then the path, as in ``.www.example.com/en/index.html``.
In a glob, ``**`` matches any characters, ``*`` matches any non-slash characters, ``?`` matches one non-slash
character, and a backslash escapes the next character. A glob must match the entire canonical URL.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from podiumlake.llm.batches import decoded
from podiumlake.llm.words import CharacterTable, code_points

ALLOW, BLOCK = "allow", "block"

_GLOB_PART = re.compile(r"\\.|\*+|.", re.DOTALL)
# Number of 64-bit state words per batch; more rules mean fewer URLs per batch.
_STATE_WORDS = 1 << 15


@dataclass(frozen=True)
class UrlRule:
    """A named glob pattern and the verdict for URLs that match it."""

    name: str
    glob: str
    verdict: str


def site_rule(verdict: str, host: str, path_prefix: str = "/") -> UrlRule:
    """Build a rule for URLs on ``host`` or any subdomain whose path starts with ``path_prefix``."""
    name = host.lower() + path_prefix
    escaped_name = re.sub(r"[*?\\]", r"\\\g<0>", name)
    if not path_prefix.startswith("/"):
        raise ValueError(
            f"the path of a site rule starts with a slash, unlike {path_prefix!r}"
        )
    return UrlRule(name, f"*.{escaped_name}**", verdict)


def sort_by_specificity(rules: Sequence[UrlRule]) -> list[UrlRule]:
    """Sort rules by descending name length, so that the most specific rule takes precedence."""
    return sorted(rules, key=lambda rule: -len(rule.name))


class GlobAutomaton:
    """Multi-pattern Shift-And glob matcher. State bit ``i`` is set when a glob has matched up to token ``i``."""

    def __init__(self, globs: Sequence[str]) -> None:
        literal_bits: dict[str, list[int]] = {"/": []}
        start_bits = []
        accept_bits = []
        any_char_bits = []
        star_bits = []
        globstar_bits = []
        bit = 0
        for glob in globs:
            start_bits.append(bit)
            for token in _GLOB_PART.findall(glob):
                if token.startswith("*"):
                    (star_bits if token == "*" else globstar_bits).append(bit)
                else:
                    bit += 1
                    (
                        any_char_bits
                        if token == "?"
                        else literal_bits.setdefault(token[-1], [])
                    ).append(bit)
            accept_bits.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self._lasts = np.array(accept_bits, np.int64)
        self._start, self._accept = self._mask(start_bits), self._mask(accept_bits)
        # Symbol 0 represents every character that is not a literal in any glob.
        alphabet = ["", *literal_bits]
        self._symbols = {character: symbol for symbol, character in enumerate(alphabet)}
        self._advance = np.array(
            [
                self._mask(
                    literal_bits.get(c, []) + (any_char_bits if c != "/" else [])
                )
                for c in alphabet
            ]
        )
        self._stay = np.array(
            [
                self._mask(globstar_bits + (star_bits if c != "/" else []))
                for c in alphabet
            ]
        )

    def _mask(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(self.words * 64, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        codes, offsets = code_points(texts)
        symbols = CharacterTable(
            lambda character: self._symbols.get(character, 0), np.int32
        )(codes)
        lengths = np.diff(offsets) - 1
        sorted_indices = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _STATE_WORDS // self.words)
        for start in range(0, len(texts), batch_size):
            indices = sorted_indices[start : start + batch_size]
            matches[indices] = self._first_accepted(
                self._simulate(symbols, offsets[indices], lengths[indices])
            )
        return matches

    def _simulate(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state. Texts must be sorted longest first, so active texts form a prefix."""
        states = np.tile(self._start, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts):
            state = states[:count]
            symbol = symbols[starts[:count] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self._advance[symbol]) | (state & self._stay[symbol])
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._lasts, lowest_set_bit), -1)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path without its query or fragment.

    The host includes any port or user name. Both values are empty if the URL is null or has no ``://``.
    """
    text, pattern = coalesce(url, lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    return host, regexp_extract(text, pattern, 2)


def apply_url_rules(
    df: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the name of the first matching ``rule`` and its ``verdict`` to every row.

    If no rule matches, ``rule`` is null and the verdict is ``default``. Null or malformed URLs are evaluated with
    an empty host and path. Duplicate rows are preserved, and existing columns with these names are overwritten.
    """
    automaton = GlobAutomaton([rule.glob for rule in rules])
    names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default], pa.string())

    @arrow_udf("rule string, verdict string")
    def evaluate_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for canonical_urls in batches:
            rule_indices = automaton.first_matches(decoded(canonical_urls)) % len(names)
            yield pa.StructArray.from_arrays(
                [names.take(rule_indices), verdicts.take(rule_indices)],
                ["rule", "verdict"],
            )

    host, path = parse_host_and_path(col(url_col).cast("string"))
    result = evaluate_rules(concat(lit("."), host, path).cast("binary"))
    return df.withColumns(
        {
            "host": host,
            "path": path,
            "rule": result["rule"],
            "verdict": result["verdict"],
        }
    )
