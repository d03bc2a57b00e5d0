"""Synthetic document generators and reference implementations shared across tests."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "row",
    "size",
    "node",
    "root",
    "key",
    "count",
    "copies",
    "position",
    "_range",
    "_salt",
    "words",
    "seed",
    "site",
    "line",
    "target",
    "weight",
    "draw",
    "quality",
    "a.b `c`",
)


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def create_documents_from_texts(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name.replace('`', '``')}`"
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def generate_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulnrstkm", k=rng.randint(3, 8))) for _ in range(count)
    ]


def generate_sentence(word_count, seed):
    return " ".join(generate_words(word_count, seed)).capitalize() + "."


def generate_clean_text(seed, lines=4):
    return "\n".join(
        generate_sentence(5 + (seed + 7 * line) % 30, seed * 100 + line)
        for line in range(lines)
    )


def generate_junk_text(seed, lines=4):
    """Generate low-quality text with all-caps words, symbol noise or repeated words."""
    corrupt = [
        lambda word: word.upper() + "!!",
        lambda word: word + "###",
        lambda word: " ".join([word] * 5),
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, generate_words(15, seed * 100 + line)))
        for line in range(lines)
    )


def collect_by_id(df, column, key="doc_id"):
    table = df.select(key, column).toArrow()
    return dict(zip(table[0].to_pylist(), table[1].to_pylist()))


def reference_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = parent[src] = parent[dst] = low
    return {node: find_root(node) for node in ids}
