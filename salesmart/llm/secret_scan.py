"""Secret detection using known credential patterns and an entropy threshold per character class.

A candidate is a run of characters from one class. Its Shannon entropy is computed over a sliding window, updating
two symbol counts and two entropy terms per step. The whole scan is a single projection of built-in Spark functions.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import text_or_empty
from salesmart.llm.spans import sort_by_start, find_matches, let, array_if, span

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
# For these two patterns a shorter match can't hide a longer one, so the regex itself can enforce the minimum length.
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_LONG_HEX_PATTERN = "[0-9a-f]{24,}"

PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are reported if any ``window``-length substring has ``min_bits`` entropy per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def run_pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# About 98% of random windows reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 20, 2.9),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 20, 3.7),
)

# Known high-entropy false positives. Each pattern must match the whole candidate.
ALLOW_LIST = (
    r"[0-9]++",  # numbers
    r"[A-Z_/-]++",  # constants
    r"(?:[A-Z]?[a-z]{2,}+|[A-Za-z]?[0-9]{0,4}+(?:[_/+-]|\z))++",  # words, identifiers and paths
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:256|384|512)-.*",  # integrity digests
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",  # placeholders and sequential characters
)


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in each full text, ordered by start offset and then by kind.

    The kinds are ``assign``, ``access`` and ``hex`` for known patterns, then ``entropy_<class name>``. The allow
    list applies only to the entropy kinds. Spans of different kinds may overlap; ``spans.redact`` masks them.

    Null and empty texts have no spans, and runtime is roughly linear in text length. Rows are scanned
    independently, so duplicate rows get identical results and empty input gives empty output. An existing
    ``secrets`` column is overwritten; all other columns are preserved.
    """

    def find_all_spans(text: Column) -> Column:
        return sort_by_start(
            F.concat(
                *_find_pattern_spans(text),
                *(
                    _find_high_entropy_spans(text, kind, allow_list)
                    for kind in char_classes
                ),
            )
        )

    return docs.withColumn("secrets", let(text_or_empty(text_col), find_all_spans))


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over the candidate's substrings of length ``window``.

    With symbol counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. The sum is stored in the
    state's ``clumping`` field and updated incrementally as one symbol enters the window and another leaves.
    """

    def find_min_term_sum(symbols: Column) -> Column:
        def update_state(state: Column, i: Column) -> Column:
            entering = symbols[i]
            leaving = F.when(i >= window, symbols[i - window]).otherwise(-1)
            counts = F.transform(
                state.counts,
                lambda count, symbol: count
                + (symbol == entering).cast("int")
                - (symbol == leaving).cast("int"),
            )
            increase = _entropy_term_delta(
                state.counts[entering] + (entering != leaving).cast("int")
            )
            decrease = F.when(
                leaving >= 0, _entropy_term_delta(state.counts[leaving])
            ).otherwise(0.0)
            term_sum = state.clumping + increase - decrease
            return _entropy_state(
                counts,
                term_sum,
                F.least(state.lowest, F.when(i >= window - 1, term_sum)),
            )

        initial_state = _entropy_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        return F.aggregate(
            F.transform(symbols, lambda _, i: i),
            initial_state,
            update_state,
            lambda state: state.lowest,
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbols, find_min_term_sum) / window


def _entropy_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
    return F.struct(
        counts.alias("counts"), term_sum.alias("clumping"), min_term_sum.alias("lowest")
    )


def _entropy_term_delta(count: Column) -> Column:
    """Return the increase in c * log2(c) when c goes from ``count - 1`` to ``count``."""
    return F.when(
        count > 1, count * F.log2(count) - (count - 1) * F.log2(count - 1)
    ).otherwise(0.0)


def _find_pattern_spans(text: Column) -> list[Column]:
    assignments = F.filter(
        array_if(
            text.contains("=") | text.contains(":"),
            find_matches(text, _ASSIGNMENT_PATTERN),
        ),
        lambda match: F.length(F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_CHARS,
    )
    access_keys = array_if(
        text.contains("AKIA"), find_matches(text, _ACCESS_KEY_PATTERN)
    )
    return list(
        map(
            _to_spans,
            PATTERN_KINDS,
            (assignments, access_keys, find_matches(text, _LONG_HEX_PATTERN)),
        )
    )


def _find_high_entropy_spans(
    text: Column, kind: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def is_secret(match: Column) -> Column:
        is_high_entropy = (
            max_window_entropy(match.value, kind.alphabet, kind.window) >= kind.min_bits
        )
        return ~match.value.rlike(rf"\A(?:{allow_pattern})\z") & is_high_entropy

    return _to_spans(
        f"entropy_{kind.name}",
        F.filter(find_matches(text, kind.run_pattern), is_secret),
    )


def _to_spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda match: span(F.lit(kind), match))
