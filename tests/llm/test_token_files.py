import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc

from salesmart.llm.token_files import (
    OrcWriteConfig,
    read_token_files,
    with_stream_offsets,
    write_token_files,
)
from salesmart.llm.tokenizing import WordEncoder
from tests.llm.plain import (
    BYTE_BPE_VOCABULARY,
    WORD_BPE_VOCABULARY,
    reference_token_ids,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    create_documents_from_texts,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import settings


def create_word_encoder(vocabulary, **options):
    return WordEncoder(
        Path(vocabulary.tokenizer_file).read_text(encoding="utf-8"),
        vocabulary.end_id,
        **options,
    )


def generate_edge_case_texts(count):
    rng = random.Random(6)
    fragments = [
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u0301",
        "e",
        "ΟΔΟΣ",
        "İ",
        "'s",
        "'",
        "ll",
        "12",
        "😀",
    ]
    fragments += ["<|endoftext|>", "<|", "word", "!?", "\x00", "한", "\u1161"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


def test_cached_word_encoding_matches_full_text_tokenization():
    texts = generate_edge_case_texts(2000)
    encoder = create_word_encoder(WORD_BPE_VOCABULARY, max_words=900)
    batches = [
        encoder.encode(pa.array(texts)[start : start + 150])
        for start in range(0, len(texts), 150)
    ]
    assert pa.concat_arrays(batches).to_pylist() == reference_token_ids(
        WORD_BPE_VOCABULARY, texts
    )


def test_word_boundaries_match_tokenizer_for_low_code_points():
    characters = list(map(chr, range(0x400)))
    texts = [
        f"Ab{char}{suffix} {char}{suffix}"
        for char in characters
        for suffix in ("", "s", "'", ".", "É")
    ]
    assert create_word_encoder(WORD_BPE_VOCABULARY).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(WORD_BPE_VOCABULARY, texts)


def test_word_encoder_rejects_tokenizer_that_preserves_whitespace_or_case():
    with pytest.raises(ValueError, match="whole texts"):
        create_word_encoder(BYTE_BPE_VOCABULARY)


@pytest.mark.parametrize("vocabulary", [WORD_BPE_VOCABULARY, BYTE_BPE_VOCABULARY])
def test_token_ids_round_trip(spark, tmp_path, vocabulary):
    texts = [None, "", generate_sentence(60_000, 0), *generate_edge_case_texts(100)]
    write_token_files(
        with_conflicting_columns(create_documents_from_texts(spark, texts)),
        f"{tmp_path}/ids",
        vocabulary,
    )
    tokens_df = read_token_files(spark, f"{tmp_path}/ids")
    assert collect_by_id(tokens_df, "token_ids") == dict(
        enumerate(reference_token_ids(vocabulary, texts))
    )


def test_offsets_follow_file_order_with_null_ids_last(spark, tmp_path):
    rows = [
        (None, "last one"),
        (5, "twice"),
        (5, "twice"),
        (5, "same id here"),
        *((-n, "a " * n) for n in range(40)),
    ]
    write_token_files(documents(spark, rows), f"{tmp_path}/ids", WORD_BPE_VOCABULARY)
    stored_columns = pa.concat_tables(
        orc.read_table(path) for path in sorted(tmp_path.glob("ids/*.orc"))
    ).to_pydict()
    assert stored_columns["doc_id"] == [*range(-39, 1), 5, 5, 5, None]
    lengths = list(map(len, stored_columns["token_ids"]))
    offsets_df = with_stream_offsets(
        read_token_files(spark, f"{tmp_path}/ids").drop("token_ids")
    ).orderBy("start")
    expected = list(
        zip(stored_columns["doc_id"], lengths, accumulate(lengths, initial=0))
    )
    assert [
        (row.doc_id, row.n_tokens, row.start) for row in offsets_df.collect()
    ] == expected


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_read_in_parallel_and_indexes_skip_rows(spark, tmp_path):
    docs_df = spark.range(24_000).selectExpr(
        "2 * id AS doc_id", "regexp_replace(md5(string(id)), '(..)', '$1 ') AS text"
    )
    orc_config = OrcWriteConfig(
        stripe_bytes=16_384, rows_per_index_entry=1000, bloom_false_positives=0.0001
    )
    write_token_files(docs_df, f"{tmp_path}/ids", WORD_BPE_VOCABULARY, orc_config)
    files = list(tmp_path.glob("ids/*.orc"))
    assert sum(orc.ORCFile(path).nstripes for path in files) > len(files)
    tokens_df = read_token_files(spark, f"{tmp_path}/ids")
    assert 0 < count_scanned_rows(tokens_df.filter("doc_id = 7778")) <= 1000
    # These odd IDs are absent but fall within row group min/max bounds, so only a Bloom filter can exclude them.
    assert count_scanned_rows(tokens_df.filter("doc_id IN (7777, 20001, 40001)")) == 0
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16384"}):
        assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > len(
            files
        )


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/ids", WORD_BPE_VOCABULARY)
    assert with_stream_offsets(read_token_files(spark, f"{tmp_path}/ids")).isEmpty()
