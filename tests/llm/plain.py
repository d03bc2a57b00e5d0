"""Naive reference implementations of the operators."""

import os
import re

import xxhash
from tokenizers import Tokenizer

from salesmart.llm.token_files import TokenizerConfig

WORD_BPE_VOCABULARY = TokenizerConfig(
    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, by_word=True
)
BYTE_BPE_VOCABULARY = TokenizerConfig(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
)


def reference_token_ids(config, texts):
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, config.end_id]
        for text in texts
    ]


def plain_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    return sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )


def plain_personal_data(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_overlap(text, benchmark_text):
    """Find the overlapping word span by brute force over every alignment and 13-word window."""
    words = dict(enumerate(split_words(text)))
    benchmark_words = split_words(benchmark_text)
    covered = []
    for shift in range(-len(benchmark_words), len(words)):
        match_positions = [
            pos
            for pos, word in enumerate(benchmark_words, start=shift)
            if words.get(pos) == word
        ]
        for start in match_positions:
            window = [pos for pos in match_positions if start <= pos < start + 13]
            covered += (
                window if len(window) >= min(11, len(benchmark_words)) >= 7 else []
            )
    return (min(covered), max(covered) + 1) if covered else None
