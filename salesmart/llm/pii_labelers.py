"""Candidate PII span extraction and the noisy labeling functions that vote on the candidates.

The patterns use possessive quantifiers and only match from the start of a character run. They find the same matches
as their backtracking equivalents, but avoid stack overflows and quadratic runtime on very long runs.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.gazetteers import PERSONAL_CUES, TECHNICAL_CUES, Gazetteer
from salesmart.llm.spans import find_matches, let, array_if

# Matches that pass format validation are always reported as PII, regardless of the other votes.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Matches are reported only if the classifier accepts them.
LOOSE_PATTERNS = {
    "spelled_email": r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    "local_phone": (
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9)][ .-])"
        r"(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{2,4}+(?:[ -][0-9]{2,4}+)++|[0-9]{3}\.[0-9]{3}\.[0-9]{4})"
    ),
    "ssn": r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "address": r"[0-9](?<![0-9.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++)++",
}

KINDS = (*STRICT_PATTERNS, *LOOSE_PATTERNS)

LABELERS = (
    "format",
    "resemblance",
    "repetition",
    "first_word",
    "last_word",
    "other_names",
    "cue",
    "attachment",
)
SHAPES = ("starts_sentence", "ends_clause", "follows_colon")

_SHARED_CUES = {"spelled_email": "email", "local_phone": "phone"}


def find_candidates(text: Column) -> Column:
    """Return all pattern matches, each with an added ``kind`` field, ordered by kind and then by start offset."""

    def match_all_patterns(has_digit: Column) -> Column:
        prefilters = dict.fromkeys(KINDS, has_digit) | {
            "email": text.contains("@"),
            "spelled_email": text.contains("at]") | text.contains("at)"),
            "name": F.lit(True),
        }
        patterns = STRICT_PATTERNS | LOOSE_PATTERNS
        return F.concat(
            *(
                array_if(
                    prefilters[kind],
                    _tag_with_kind(kind, find_matches(text, patterns[kind])),
                )
                for kind in KINDS
            )
        )

    return let(text.rlike("[0-9]"), match_all_patterns)


def apply_labelers(candidate: Column, gazetteer: Gazetteer) -> Column:
    """Return one vote per entry in ``LABELERS``: 1 for PII, -1 for not PII, 0 to abstain."""
    votes = (
        _regex_votes(candidate)
        | _gazetteer_votes(candidate, gazetteer)
        | _context_votes(candidate)
    )
    return F.array(
        *(F.coalesce(votes[name].cast("int") * 2 - 1, F.lit(0)) for name in LABELERS)
    )


def extract_shape_features(candidate: Column) -> Column:
    """Return one binary feature per entry in ``SHAPES``. No labeler uses them; the classifier learns their weights."""
    flags = (
        candidate.before.rlike(r"(?:\A|[.!?]\s|\n)\z"),
        candidate.after.rlike(r"\A(?:[.,;\n]|\z)"),
        candidate.before.rlike(r":\s*\z"),
    )
    return F.array(*(flag.cast("int") for flag in flags))


def _regex_votes(candidate: Column) -> dict[str, Column]:
    value = candidate.value
    digits = F.regexp_replace(value, "[^0-9]+", "")
    format_checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split(value, r"\."),
            lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
        ),
        "card": F.length(digits).between(16, 19)
        & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }
    # These form a separate labeler so that they don't inherit the high reliability learned for checksums.
    heuristic_checks = {
        "spelled_email": value.rlike(r"[A-Za-z]{2}\z"),
        "local_phone": F.length(digits).between(10, 11),
        "ssn": ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"),
    }
    is_repeated_digit = (F.length(digits) > 5) & (
        F.replace(digits, F.left(digits, F.lit(1))) == ""
    )
    has_repeated_word = (candidate.kind == "name") & (
        F.size(F.array_distinct(_extract_words(value))) < F.size(_extract_words(value))
    )
    return {
        "format": _select_by_kind(candidate, format_checks),
        "resemblance": _select_by_kind(candidate, heuristic_checks),
        "repetition": F.when(is_repeated_digit | has_repeated_word, False),
    }


def _gazetteer_votes(candidate: Column, gazetteer: Gazetteer) -> dict[str, Column]:
    words = _extract_words(candidate.value)
    last_word = F.try_element_at(words, F.lit(-1))
    has_given_name = F.exists(words, lambda word: word.isin(*gazetteer.given_names))
    first_word_checks = {
        "card": candidate.value.rlike(r"\A[2-6]"),
        "name": has_given_name,
    }
    last_word_checks = {
        "email": last_word.isin(*gazetteer.top_level_domains),
        "spelled_email": last_word.isin(*gazetteer.top_level_domains),
        "address": last_word.isin(*gazetteer.street_types),
        "name": F.when(last_word.isin(*gazetteer.family_names), True),
    }
    is_non_person_name = (candidate.kind == "name") & F.exists(
        words, lambda word: word.isin(*gazetteer.non_person_words)
    )
    return {
        "first_word": _select_by_kind(candidate, first_word_checks),
        "last_word": _select_by_kind(candidate, last_word_checks),
        "other_names": F.when(is_non_person_name, False),
    }


def _context_votes(candidate: Column) -> dict[str, Column]:
    def follows_cue(cues: str, max_gap_words: int) -> Column:
        """Check whether a cue word precedes the candidate with at most ``max_gap_words`` words in between."""
        gap = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+"
        return candidate.before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues.split())}){gap}\z"
        )

    has_pii_cue = _select_by_kind(
        candidate,
        {
            kind: follows_cue(PERSONAL_CUES[_SHARED_CUES.get(kind, kind)], 2)
            for kind in KINDS
        },
    )
    is_inside_token = candidate.before.rlike(
        r"[\p{L}\p{N}_/#$]\z"
    ) | candidate.after.rlike(r"\A[\p{L}\p{N}_/%]")
    return {
        "cue": F.when(follows_cue(TECHNICAL_CUES, 1), False).when(has_pii_cue, True),
        "attachment": F.when(is_inside_token, False),
    }


def _tag_with_kind(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda match: match.withField("kind", F.lit(kind)))


def _select_by_kind(candidate: Column, checks_by_kind: Mapping[str, Column]) -> Column:
    """Return the result of the check for the candidate's kind, or null if that kind has no check."""
    return F.coalesce(
        *(
            F.when(candidate.kind == kind, check)
            for kind, check in checks_by_kind.items()
        )
    )


def _extract_words(value: Column) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}+"), 0)
