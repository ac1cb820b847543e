"""Tests for URL filtering. All hostnames are synthetic."""

import math
import random
from collections import Counter
from functools import partial
from urllib.parse import urlsplit

import pytest

from saltwedge.llm import queries, url_filter
from saltwedge.llm.url_filter import (
    classify_urls,
    train_url_model,
    cross_validate_by_host,
)
from saltwedge.llm.url_labels import label_pages
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import collect_by_id, prose, with_conflicting_columns
from tests.support.tables import collect_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, urls):
    return create_small_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        create_small_dataframe(
            spark, [(None, True), ("https://a.example/", None)], LABELLED_URLS_SCHEMA
        )
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "https://WWW.Example.com/en/1?a=b": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/x://y": ("net", "/es/x://y", "net/es/", "block"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://É.internet/fr/\n": ("É.internet", "/fr/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_rows(
        classify_urls(make_pages_df(spark, cases), untrained, queries.URL_RULES)
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == cases


def test_model_classifies_unseen_and_malformed_urls(spark):
    rng = random.Random(1)

    def make_labelled_url(index):
        name = prose(index, 1).strip(".,")
        return rng.choice(
            [
                (f"https://{name}.example.org/news/{name}.html", False),
                (f"https://{name}.example.bid/news/{name}.html", True),
                (f"https://www.{name}.example.org/?page={index}", False),
                (
                    f"http://{rng.getrandbits(48):x}.example.org/a/b/c?x=1&y=2&id={index}",
                    True,
                ),
            ]
        )

    train_rows = [make_labelled_url(n) for n in range(300)]
    test_rows = [make_labelled_url(n) for n in range(300, 400)]
    model = train_url_model(
        create_small_dataframe(
            spark, train_rows + train_rows[:20], LABELLED_URLS_SCHEMA
        ),
        max_rows=250,
        trees=5,
    )
    edge_case_urls = [None, "", "://", "https://example.org/" + "😀9" * 50_000]
    input_df = with_conflicting_columns(
        make_pages_df(spark, [url for url, _ in test_rows] + edge_case_urls),
        "features",
        "prediction",
        "Host",
        "best",
    )
    classified_df = classify_urls(input_df, model, {})
    predictions = collect_by_id(classified_df, "page_id")
    assert [predictions[page_id]["verdict"] == "block" for page_id in range(100)] == [
        blocked for _, blocked in test_rows
    ]
    assert all(0 <= row["block_score"] <= 1 for row in predictions.values())
    assert all(
        row["features"] == row["odd.name"] == "clash" for row in predictions.values()
    )
    assert len(predictions) == 104 and "Host" not in classified_df.columns
    assert (
        classify_urls(input_df.union(input_df), model, queries.URL_RULES).count() == 208
    )
    assert (
        collect_rows(classify_urls(input_df.limit(0), model, queries.URL_RULES)) == []
    )


def test_rejects_invalid_rule_verdict(spark, untrained):
    with pytest.raises(ValueError, match="deny"):
        classify_urls(make_pages_df(spark, []), untrained, {"com/": "deny"})


def test_lexical_features_match_python_reference(spark):
    def entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    def reference_features(url):
        _, host, path, query, _ = urlsplit(url)
        host = host.lower()
        return [
            *map(len, (url, host, path, query)),
            *(host.count("."), host.count("-"), sum(map(bool, path.split("/")))),
            *(
                sum(map(str.isdigit, part)) / max(len(part), 1)
                for part in (url, host, path)
            ),
            *(
                entropy(url),
                entropy(host),
                sum(map(bool, query.split("&"))),
                query.count("="),
            ),
        ]

    urls = [
        "https://A-1.b-2.example/x//y9/?a=1&&b=c=d#e?f=g",
        "http://example/#?a=b",
        "http://7.example/東京😀.html",
        "",
    ]
    for url, *actual in (
        url_filter._with_url_parts(make_pages_df(spark, urls))
        .select("url", *url_filter._lexical_features())
        .collect()
    ):
        assert actual == pytest.approx(reference_features(url))


def test_labels_pages_by_visible_content_and_host(spark):
    clean_html = f"<p>{prose(1)}</p>"
    base_url = "https://news.example/"
    cases = [
        (base_url, clean_html, False, None),
        (
            base_url,
            f"<SCRIPT>'</p>{'casino ' * 99}'</SCRIPT><!-- {'poker ' * 99} -->{clean_html}{'&nbsp;' * 999}",
            False,
            None,
        ),
        (
            base_url,
            f"{clean_html} 1 < 2, and one <a href='/ads/ads/ads'>poker</a> game <script>{'bets ' * 99}",
            False,
            None,
        ),
        (None, "Two words", False, None),
        (base_url, f"{clean_html} {'Casino pills! ' * 5}", True, "terms"),
        (
            base_url,
            f"<article>Our friends:</article><a href=/x>{clean_html}</a>",
            True,
            "links",
        ),
        (base_url, f"{clean_html} {'#$%! 12 ' * 200}", True, "symbols"),
        (base_url, "buy it now " * 100_000, True, "repetition"),
        (base_url, "<script " * 100_000, True, "empty"),
        (base_url, "", True, "empty"),
        ("http://Free-Bets.example/", clean_html, True, "host"),
        ("http://free-bets.example/", None, True, "host"),
        ("http://alphabets.example/casino", None, None, None),
    ]
    pages_df = create_small_dataframe(
        spark, [case[:2] for case in cases * 2], "url string, html string"
    )
    pages_df = with_conflicting_columns(pages_df, "blocked", "reason", "fetched")
    assert Counter(map(tuple, label_pages(pages_df).collect())) == Counter(
        (url, *label) for url, _, *label in cases * 2
    )
    assert collect_rows(label_pages(pages_df.limit(0))) == []


def test_model_trained_on_content_labels_generalises_to_unseen_hosts(spark):
    rng, pages = random.Random(2), []
    for host_index in range(150):
        is_spam_host = host_index % 4 == 0
        name = (
            f"{rng.getrandbits(44):x}"
            if is_spam_host
            else prose(host_index, 1).strip(".,")
        )
        for page in range(6):
            # Add label noise: about 1 in 30 pages gets the opposite label from its host.
            is_spam_page = is_spam_host != (rng.random() < 1 / 30)
            pages.append(
                (
                    f"https://{name}.example.org/{host_index}/{page}",
                    "buy now " * 30 if is_spam_page else prose(page),
                )
            )
    labelled_df = label_pages(
        create_small_dataframe(spark, pages + pages[:9], "url string, html string")
    )
    fold_metrics = collect_by_id(
        cross_validate_by_host(labelled_df, 2, train=partial(train_url_model, trees=3)),
        "fold",
    )
    overall_metrics = fold_metrics.pop(None)
    assert (
        overall_metrics["urls"]
        == sum(fold["urls"] for fold in fold_metrics.values())
        == 900
    )
    assert overall_metrics["blocked"] == sum(
        html.startswith("buy") for _, html in pages
    )
    assert overall_metrics["precision"] > 0.9 and overall_metrics["recall"] > 0.8


def test_model_does_not_memorise_hostnames(spark):
    rng = random.Random(3)
    host_labels = {"".join(rng.sample("abcdefgh", 8)): i % 4 == 0 for i in range(200)}
    train_rows = [
        (f"https://{name}.example.org/{page}", blocked)
        for name, blocked in host_labels.items()
        for page in range(9)
    ]
    labelled_df = create_small_dataframe(spark, train_rows, LABELLED_URLS_SCHEMA)
    classified_df = classify_urls(
        labelled_df, train_url_model(labelled_df, trees=2, depth=2), {}
    )
    mean_scores = dict(classified_df.groupBy("blocked").avg("block_score").collect())
    assert mean_scores[True] - mean_scores[False] < 0.2


def test_cross_validation_handles_unlabelled_input_and_rejects_single_fold(spark):
    unlabelled_df = create_small_dataframe(
        spark, [(None, True), ("https://a.example/", None)], LABELLED_URLS_SCHEMA
    )
    assert collect_rows(cross_validate_by_host(unlabelled_df, 2)) == []
    with pytest.raises(ValueError, match="two folds"):
        cross_validate_by_host(unlabelled_df, 1)
