"""Test the built-in corpus jobs against reference implementations, using sample tables plus edge-case rows."""

import hashlib
import io
import pickle
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from salesmart.catalogue import get_expected_sql
from salesmart.llm import jobs
from tests.llm.plain import (
    WORD_BPE_VOCABULARY,
    hamming_distance,
    plain_fingerprint,
    reference_token_ids,
    plain_personal_data,
    plain_secrets,
    split_words,
)
from tests.llm.support import generate_clean_text, reference_connected_components
from tests.support import assert_same_table, collect_sorted_rows

JOBS = [
    jobs.shard_corpus,
    jobs.group_near_copies,
    jobs.dedupe_embeddings,
    jobs.mix_corpus_sources,
    jobs.scan_corpus_secrets,
    jobs.store_corpus_tokens,
    jobs.find_benchmark_leaks,
    jobs.strip_corpus_boilerplate,
    jobs.scan_corpus_personal_data,
    jobs.score_corpus_quality,
]


class LibraryBlockingUnpickler(pickle.Unpickler):
    """Unpickle task functions as if on an executor without salesmart installed."""

    def find_class(self, module, name):
        assert not module.startswith("salesmart"), f"A task needs {module}.{name}."
        # Stub out broadcast variables: they are loaded by id, which only a real task can resolve.
        return (
            int if module == Broadcast.__module__ else super().find_class(module, name)
        )


@pytest.fixture(scope="module")
def folder(sample_folder, tmp_path_factory):
    """Copy the sample tables, adding synthetic rows and columns whose names collide with job output columns."""
    edge_case_texts = [
        None,
        None,
        "",
        " \n",
        "😀 x@y.org token=abcdef",
        generate_clean_text(0, lines=200),
    ]
    edge_case_vectors = [
        None,
        [0.0] * 64,
        [None] * 64,
        [1.0] * 64,
        [1.0] * 64,
        [1.0] * 63 + [2.0],
        [1.0] * 63 + [6.0],
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 10**12 + n, "text": text}
            for n, text in enumerate(edge_case_texts)
        ],
        "embeddings": [
            {"vec_id": -n - 1, "embedding": vector, "label": 1}
            for n, vector in enumerate(edge_case_vectors)
        ],
        "labels": [{"doc_id": 10**12}],
        "benchmark": [],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        sample = pq.read_table(f"{sample_folder}/{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        for conflicting_name in (
            "size",
            "spans",
            "start",
            "component_id",
            "shard",
            "score",
        ):
            combined = combined.append_column(
                conflicting_name, pa.repeat("extra", len(combined))
            )
        pq.write_table(combined, path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    """Return a lookup of job results. Jobs run concurrently because on small tables they mostly wait."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, value):
        pickled = original_dumps(serializer, value)
        LibraryBlockingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
        futures = {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in JOBS
        }
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def table(folder):
    return lambda name: pq.read_table(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(table):
    return {
        doc_id: text or ""
        for doc_id, text in collect_sorted_rows(
            table("documents").select(["doc_id", "text"])
        )
    }


@pytest.mark.parametrize("job", [job for job in JOBS if get_expected_sql(job)])
def test_job_matches_reference_sql(result_of, table, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.register(name, table(name))
        assert_same_table(result_of(job), pa.table(conn.sql(get_expected_sql(job))))


def test_mix_approximates_source_targets(result_of, texts):
    mix = result_of(jobs.mix_corpus_sources).to_pandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    source_stats = mix.groupby("source", dropna=False).agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert (
        source_stats.target.sum() == pytest.approx(mix["size"].sum())
        and (mix.taken <= 3 * mix["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all()


@pytest.mark.parametrize(
    ("job", "scan"),
    [
        (jobs.scan_corpus_secrets, plain_secrets),
        (jobs.scan_corpus_personal_data, plain_personal_data),
    ],
)
def test_span_reports_match_reference_counts_and_digests_without_flagging_clean_text(
    result_of, texts, job, scan
):
    report = result_of(job).to_pylist()
    assert len(report) == len(texts) and any(row["spans"] for row in report)
    for row in report:
        spans = scan(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(
            {
                name.removeprefix("n_"): count
                for name, count in row.items()
                if name.startswith("n_")
            }
        )
        assert counts == Counter(kind for kind, _, _ in spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)


def test_stored_tokens_match_reference_tokenizer(result_of, texts):
    encoded = reference_token_ids(WORD_BPE_VOCABULARY, texts.values())
    lengths = list(map(len, encoded))
    checksums = (
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))
        for ids in encoded
    )
    expected = list(zip(texts, accumulate(lengths, initial=0), lengths, checksums))
    assert collect_sorted_rows(result_of(jobs.store_corpus_tokens)) == expected


def test_near_duplicates_match_all_pairs_comparison(result_of, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    similar_pairs = (
        pair
        for pair in combinations(texts, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", root)
        for doc_id, root in reference_connected_components(texts, similar_pairs).items()
    ]
    assert collect_sorted_rows(result_of(jobs.group_near_copies)) == expected


def test_shards_are_balanced_and_colocate_duplicates(result_of, texts):
    assignments = result_of(jobs.shard_corpus).to_pandas()
    assert dict(zip(assignments.doc_id, assignments.text_crc32)) == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.03 * shard_sizes.min()
    )
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1


def test_flags_documents_containing_benchmark_items(result_of, texts, table):
    items = [
        " ".join(split_words(text)) for text in table("benchmark")["text"].to_pylist()
    ]
    normalized_texts = {
        doc_id: " ".join(split_words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_texts.items()
    ]
    assert (
        collect_sorted_rows(
            result_of(jobs.find_benchmark_leaks).select(["doc_id", "contaminated"])
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_predicts_held_out_quality_labels(result_of, texts, table):
    scored = result_of(jobs.score_corpus_quality).to_pandas()
    assert dict(zip(scored.doc_id, scored.held_out)) == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    assert scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(table("labels").to_pandas(), on="doc_id")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.97
