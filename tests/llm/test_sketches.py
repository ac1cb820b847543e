import pytest
from pyspark.sql import functions as F

from saltwedge.llm.sketches import (
    containment,
    containment_in_collection,
    from_hex,
    merge_sketches,
    overlap,
    build_sketch,
    to_hex,
)
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def evaluate(spark, a, b, **columns):
    return collect_rows(
        create_small_dataframe(spark, [(a, b)], "a string, b string").withColumns(
            columns
        )
    )[0]


@pytest.mark.parametrize(("fraction", "error"), [(1, 1e-12), (1 / 8, 0.08)])
def test_containment_in_much_larger_document(spark, fraction, error):
    small = f"{prose(1, 1500)} {prose(2, 500)}"
    large = f"{prose(3, 60_000)} {prose(1, 1500).upper()}"
    a = build_sketch("a", fraction)
    b = build_sketch("b", fraction)
    actual = evaluate(
        spark,
        small,
        large,
        inside=containment(a, b),
        overlap=overlap(b, a),
        kept=F.size(b),
    )
    assert actual["inside"] == pytest.approx(
        len(shingles(small) & shingles(large)) / len(shingles(small)), abs=error
    )
    assert actual["overlap"] == actual["inside"]
    assert actual["kept"] == pytest.approx(fraction * len(shingles(large)), rel=error)


def test_excerpt_is_fully_contained_in_source_unless_sketch_is_empty(spark):
    words = prose(4, 300).split()
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(100)
        for length in (8, 12, 20)
    ]
    containment_col = containment(
        build_sketch("text"), build_sketch(F.lit(" ".join(words)))
    )
    actual_df = documents(spark, excerpts).select(
        F.array_size(build_sketch("text")) > 0, containment_col
    )
    assert set(actual_df.collect()) == {(True, 1), (False, None)}


@pytest.mark.parametrize("words", [2, 800])
def test_merging_and_downsampling_commute(spark, words):
    merged = merge_sketches(
        build_sketch("a", 0.01), build_sketch("b", 0.01), fraction=0.01
    )
    downsampled = merge_sketches(
        build_sketch("a", 1), build_sketch("b", 1), fraction=0.01
    )
    actual = evaluate(
        spark, prose(1, words), prose(2, words), merged=merged, thinned=downsampled
    )
    assert actual["merged"] == actual["thinned"] and bool(actual["merged"]) == (
        words == 800
    )


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "sketch", build_sketch("text", fraction=1)
    )
    rows = collect_by_id(sketches_df.withColumn("again", from_hex(to_hex("sketch"))))
    assert all(row["sketch"] == row["again"] != [] for row in rows.values())
    assert rows[0]["sketch"] == rows[1]["sketch"] == rows[2]["sketch"]
    assert len({tuple(row["sketch"]) for row in rows.values()}) == 5


def test_containment_in_collection(spark):
    def create_sketched_docs(texts):
        return with_conflicting_columns(documents(spark, texts), "_hash").withColumn(
            "sketch", build_sketch("text")
        )

    docs = create_sketched_docs(
        [
            prose(1, 900),
            f"{prose(2, 900)} {prose(9, 900)}",
            prose(8, 900),
            "no hash of these is kept",
        ]
    )
    collection_df = create_sketched_docs([prose(1, 900), prose(1, 900), prose(2, 900)])
    actual = collect_by_id(containment_in_collection(docs, collection_df, ["doc_id"]))
    assert [actual[doc_id]["containment"] for doc_id in range(4)] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        None,
    ]
    assert {
        row["containment"]
        for row in collect_rows(
            containment_in_collection(docs, docs.limit(0), ["source"])
        )
    } == {0}
    assert (
        collect_rows(
            containment_in_collection(docs.limit(0), collection_df, ["doc_id"])
        )
        == []
    )


def test_null_sketch_is_ignored_by_merge_and_has_null_containment(spark):
    sketch = build_sketch("a")
    null_sketch = F.lit(None).cast("array<bigint>")
    metric_cols = {
        "of_null": containment(null_sketch, sketch),
        "of_none": overlap(merge_sketches(null_sketch), sketch),
    }
    actual = evaluate(
        spark,
        prose(1),
        None,
        own=sketch,
        merged=merge_sketches(null_sketch, sketch),
        **metric_cols,
    )
    assert actual["merged"] == actual["own"]
    assert (actual["of_null"], actual["of_none"]) == (None, None)
