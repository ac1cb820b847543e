"""Heuristic labels to bootstrap the URL filter on an unlabelled crawl.

URLs are labelled from the content of their fetched pages. The model learns which URL patterns to block, and
can then classify URLs before they are fetched. Labelling is a single pass over the pages, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column, bind_once
from saltwedge.llm.url_filter import url_host

# Words that mark a host or page as gambling, adult, pharmacy, advertising or spam.
BLOCKED_TERMS = (
    "bets",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "track",
    "spam",
)

MIN_TERMS, MAX_TERM_SHARE = 3, 0.02
MAX_LINK_SHARE = 0.5
MIN_LETTER_SHARE = 0.7
# The vocabulary of prose grows with the square root of its length (Heaps' law), by a far larger factor than this.
MIN_VOCABULARY_FACTOR = 1.5

# Unclosed elements and comments match to the end of the page, which also keeps matching linear.
_INVISIBLE_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_LINK_PATTERN = r"(?is)<a\b.*?(?:</a\s*>|\z)"
_SEPARATOR_PATTERN = r"</?[A-Za-z!][^>]*>?|&#?\w{1,8};|[\t-\r]"


def page_block_reason(
    html: ColumnOrName, terms: Sequence[str] = BLOCKED_TERMS
) -> Column:
    """Return the first check that a page's full visible text fails: 'empty', 'terms', 'links', 'symbols' or 'repetition'.

    The result is null if all checks pass or ``html`` is null.
    """

    def check_page(visible_html: Column) -> Column:
        text = F.lower(F.regexp_replace(visible_html, _SEPARATOR_PATTERN, " "))
        link_text = F.regexp_replace(
            F.array_join(
                F.regexp_extract_all(visible_html, F.lit(_LINK_PATTERN), 0), " "
            ),
            _SEPARATOR_PATTERN,
            " ",
        )
        return bind_once(
            text,
            lambda text: bind_once(
                _page_metrics(text, link_text),
                lambda metrics: _first_failed_check(metrics, terms),
            ),
        )

    return bind_once(
        F.regexp_replace(as_column(html), _INVISIBLE_HTML_PATTERN, " "), check_page
    )


def label_pages(pages: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """Return each page's ``url``, whether it should be ``blocked``, and the ``reason``.

    The reason is the ``page_block_reason`` of its ``html``, or else 'host' if a word in its host is a blocked term.
    A page with neither ``html`` nor such a word has no evidence, so its label is null. All rows are kept, including
    duplicates. Empty input returns no rows, and other columns are ignored.
    """
    host_has_term = F.exists(
        F.split(url_host("url"), "[^a-z]+"), lambda word: word.isin(list(terms))
    )
    reason = F.coalesce(page_block_reason("html", terms), F.when(host_has_term, "host"))
    checked_pages = pages.select(
        "url", reason.alias("reason"), F.isnotnull("html").alias("fetched")
    )
    blocked = F.when(F.isnotnull("reason"), True).when(F.col("fetched"), False)
    return checked_pages.select("url", blocked.alias("blocked"), "reason")


def _page_metrics(text: Column, link_text: Column) -> Column:
    def count_chars(part: Column) -> Column:
        return F.length(F.replace(part, F.lit(" ")))

    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
    return F.struct(
        words.alias("words"),
        count_chars(text).alias("characters"),
        count_chars(link_text).alias("in_links"),
    )


def _first_failed_check(metrics: Column, terms: Sequence[str]) -> Column:
    words = metrics["words"]
    char_count = metrics["characters"]
    term_count = F.array_size(F.filter(words, lambda word: word.isin(list(terms))))
    min_vocabulary_size = F.floor(MIN_VOCABULARY_FACTOR * F.sqrt(F.array_size(words)))
    return (
        F.when(char_count == 0, "empty")
        .when(
            (term_count >= MIN_TERMS)
            & (term_count > MAX_TERM_SHARE * F.array_size(words)),
            "terms",
        )
        .when(metrics["in_links"] > MAX_LINK_SHARE * char_count, "links")
        .when(
            F.length(F.array_join(words, "")) < MIN_LETTER_SHARE * char_count, "symbols"
        )
        .when(F.array_size(F.array_distinct(words)) < min_vocabulary_size, "repetition")
    )
