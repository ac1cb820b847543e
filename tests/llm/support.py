"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import inspect
import random
from pathlib import Path

import duckdb

from saltwedge.sources.tables import create_small_dataframe
from tests.support.tables import collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\u00a0WORDS here",
    "É İ ß 東京 😀 e\u0301\x00",
    "long text " * 30_000,
]

_SYLLABLES = "the an re or in st ing ed ly on er ha ble tion".split()


def prose(seed, words=200):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def documents(spark, texts, sources=("web",)):
    """Create a DataFrame with one document per text, with IDs starting at 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, None, sources[doc_id % len(sources)], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns whose names need quoting, plus ``names`` that collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in ("odd.name", "two words", *names))
    )


def collect_by_id(result, key="doc_id"):
    return {row[key]: row for row in collect_rows(result)}


def as_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def reference_components(nodes, edges):
    """Map each node to its connected component by propagating the minimum ID along the edges until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def run_reference_sql(query, data_dir):
    """Run a built-in query's companion SQL file in DuckDB against the tables in ``data_dir`` and return the rows."""
    statement = (
        Path(inspect.getfile(query))
        .with_name(f"{query.__name__}.sql")
        .read_text("utf-8")
    )
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
