"""Check the predefined queries against Python reference implementations on the sample tables."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from saltwedge.llm import queries
from saltwedge.llm.tokenizing import resolve_tokenizer_path
from tests.llm import test_personal_data
from tests.llm.support import collect_by_id, sha256, reference_components
from tests.support.tables import assert_same_rows, collect_rows, read_stored_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_stored_rows(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def components_from_adjacency(ids, adjacency):
    return reference_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )


def test_url_verdicts(spark, sample_dir):
    actual = collect_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    for page in read_stored_rows(sample_dir, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", page["url"] or "").groups("")
        host, row = host.encode().lower().decode(), actual.pop(page["page_id"])
        rules = [(rule, *rule.split("/", 1)) for rule in queries.URL_RULES]
        matching_rules = [
            rule
            for rule, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
        ]
        rule = max(matching_rules, key=len, default=None)
        verdict = queries.URL_RULES.get(
            rule, "block" if row["block_score"] >= 0.5 else "allow"
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule,
            verdict,
        )
    assert not actual


@pytest.mark.parametrize(
    ("query", "plain_spans", "kinds"),
    [
        (
            queries.personal_data_report,
            test_personal_data.plain_spans,
            ("email", "ip", "card", "phone"),
        ),
    ],
)
def test_span_reports(spark, sample_dir, texts, query, plain_spans, kinds):
    actual = collect_by_id(query(spark, sample_dir))
    expected = []
    for doc_id, text in texts.items():
        base_spans, spans = [
            ":".join(map(str, span)) for span in plain_spans(text)
        ], actual[doc_id].pop("spans")
        assert set(base_spans) <= set(spans.split(",")) and (
            re.search(r"[\d@]", text) or not spans
        )
        counts = {
            f"n_{kind}": sum(span.startswith(kind) for span in base_spans)
            for kind in kinds
        }
        expected.append(
            {"doc_id": doc_id, **counts, "base_sha256": sha256(",".join(base_spans))}
        )
    assert len({row["base_sha256"] for row in expected}) > 5
    assert_same_rows(list(actual.values()), expected)


def test_packed_sequences_contain_every_token_exactly_once(
    spark, sample_dir, token_ids
):
    chunks = collect_rows(queries.packed_sequences(spark, sample_dir))
    doc_totals = Counter()
    sequence_totals = Counter()
    for totals, id_col, offset_col in (
        (doc_totals, "doc_id", "doc_offset"),
        (sequence_totals, "sequence_id", "offset"),
    ):
        for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
            assert chunk[offset_col] == totals[chunk[id_col]]
            totals[chunk[id_col]] += chunk["n_tokens"]
    assert doc_totals == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert all(
        chunk["sequence_length"]
        == max(512, 1 << (sequence_totals[chunk["sequence_id"]] - 1).bit_length())
        for chunk in chunks
    )


def test_embedding_duplicates(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = components_from_adjacency(ids, adjacency)
    expected = [
        (vec_id, n_links - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    ]
    actual_df = queries.embedding_duplicates(spark, sample_dir).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_simhash_duplicates(spark, sample_dir, texts):
    def compute_fingerprint(text):
        words = text.encode().lower().split()
        shingles = [
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        bit_strings = [
            f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
        ]
        return int(
            "0"
            + "".join(
                "01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)
            ),
            2,
        )

    fingerprints = np.array(list(map(compute_fingerprint, texts.values())), np.uint64)
    component_ids = components_from_adjacency(
        list(texts), np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in zip(texts, fingerprints)
    ]
    actual_df = queries.simhash_duplicates(spark, sample_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted(actual_df.collect()) == expected


def test_token_shard_report(spark, sample_dir, token_ids):
    expected, start = [], 0
    for doc_id, ids in token_ids.items():
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert sorted(queries.token_shard_report(spark, sample_dir).collect()) == expected
