"""Generate synthetic labelled examples for training the PII tagger on an unannotated corpus.

Synthetic PII is inserted into passages from the corpus itself, so the tagger learns what its non-PII text
looks like. Hard negatives, such as dates, prices and hashes, are also inserted, without a label. Both are placed
between words, directly after a key, or inside quotes, brackets and markup.
"""

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saltwedge.llm.pii.network import DELIMITERS
from saltwedge.llm.pii.tagger import PASSAGE_LENGTH
from saltwedge.llm.spans import SPANS_TYPE
from saltwedge.llm.training import bounded_sample
from saltwedge.skew.joins import broadcast_if_small
from saltwedge.storage.scratch import materialise

# Template placeholders: '#' is a digit, '^' an uppercase letter, '~' a hex digit, '`' a letter or digit, '{w}' a
# word from the passage, '{b}' an integer from 0 to 255, '{t}' a top-level domain and '{d}' a delimiter.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{w}.##@{w}#.{w}.{t}",
        "{w}_{w}#@{w}-{w}.{t}",
        "{w}[at]{w}[dot]{t}",
        "{w}(at){w}.{t}",
        "{w} [at] {w} [dot] {t}",
    ),
    "ip": (
        "{b}.{b}.{b}.{b}",
        "{b}.{b}.{b}.{b}",
        "~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "~~~~:~~~::~~~~:~~~~",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "^^####################",
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "#.#.",
    "#.##.#",
    "##.##%",
    "$#,###.##",
    "#,###,###",
    "20##-##-##",
    "##/##/19##",
    "19##-20##",
    "##:##:##",
    "(####)",
    "[##]",
    "^^ ^^-^^ #.#",
    "@{w}",
    "({w})",
    "[{w}]",
    "{w}-{w}",
    "{w}_{w}",
    "{w}.{t}",
    "https://www.{w}.{t}/{w}/####",
    "~" * 32,
    '{w} = "' + "~" * 40 + '"',
    "`" * 24,
    "#.#######",
    "#.##############",
    "##.##########",
    "-##.#####",
    "978-#-##-######-#",
    "978-#-####-####-#",
    "#-###-#####-#",
    "ISBN 978##########",
)
# (prefix, suffix) pairs that can surround a value, in addition to whitespace and sentence punctuation.
CONTEXT_TEMPLATES = (
    ("{w}:", ""),
    ("{w}=", ""),
    ("^^^:", ""),
    ("?{w}=", "&{w}=#"),
    ("{w},", ",{w}"),
    ('"', '"'),
    ("'", "'"),
    ("«", "»"),
    ("(", ")"),
    ("[", "]"),
    ("<", ">"),
    ('{w}="', '"'),
    ('{"{w}":"', '"}'),
    ("<{w}>", "</{w}>"),
    ("{d}", "{d}"),
    ("{w}{d}", "{d}{w}"),
    ("{w}{d}{d}", "{d}{d}"),
)

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "`": ascii_letters + digits,
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "co.uk")
_SEPARATORS = (" ", " ", " ", " ", ", ", ". ", ".\n", "\n", "; ", "!! ", "*** ")
_EXCERPT_LENGTH = 1000
# Matches words that may be real PII and therefore cannot be used as unlabelled text.
_POSSIBLE_PII_PATTERN = re.compile(r"@|\d.*\d.*\d|\+\d")


def generate_synthetic_examples(
    docs: DataFrame, max_documents: int = 1000, num_examples: int = 16_000
) -> DataFrame:
    """Generate about ``num_examples`` rows of ``text`` and ``spans`` from excerpts of up to ``max_documents`` texts.

    The output is deterministic for a given corpus, and empty if the corpus has no text.
    """
    max_start = F.greatest(F.length("text") - _EXCERPT_LENGTH, F.lit(1))
    excerpt = F.substr(
        "text", F.pmod(F.hash("doc_id"), max_start) + 1, F.lit(_EXCERPT_LENGTH)
    )
    sampled_ids = bounded_sample(docs.select("doc_id"), max_documents, "doc_id")
    texts = docs.join(
        broadcast_if_small(sampled_ids, max_documents), "doc_id", "left_semi"
    ).where("text != ''")
    excerpts = materialise(
        bounded_sample(texts.select(excerpt.alias("text")), max_documents, "text")
    )
    examples_per_excerpt = -(-num_examples // max(excerpts.count(), 1))
    schema = StructType.fromDDL(f"text string, spans {SPANS_TYPE}")
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                rng = random.Random(text)
                words = [
                    word
                    for word in re.findall(r"\S+\s?", text + " ")
                    if not _POSSIBLE_PII_PATTERN.search(word)
                ] or ["the "]
                template_words = re.findall("[A-Za-z]{2,10}", text) or ["mail"]
                yield pa.RecordBatch.from_pylist(
                    [
                        _generate_example(words, template_words, rng)
                        for _ in range(examples_per_excerpt)
                    ],
                    arrow_schema,
                )

    return excerpts.mapInArrow(generate_batches, schema)


def _generate_example(
    words: list[str], template_words: list[str], rng: random.Random
) -> dict:
    """Build a passage of consecutive words, randomly inserting PII or hard negatives that fit without truncation."""
    text = ""
    spans = []
    word_index = rng.randrange(len(words))
    while len(text) < PASSAGE_LENGTH:
        if rng.random() < 0.2:
            kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.6 else None
            value = _fill_template(
                rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES),
                template_words,
                rng,
            )
            context = rng.choice(CONTEXT_TEMPLATES) if rng.random() < 0.5 else ("", "")
            prefix, suffix = (
                _fill_template(template, template_words, rng) for template in context
            )
            if len(text + prefix + value) < PASSAGE_LENGTH:
                text += prefix
                if kind:
                    spans.append(
                        {
                            "kind": kind,
                            "start": len(text),
                            "end": len(text) + len(value),
                        }
                    )
                text += value + suffix + rng.choice(_SEPARATORS)
        if text and rng.random() < 0.02:
            break
        text += words[word_index % len(words)]
        word_index += 1
    return {"text": text[:PASSAGE_LENGTH], "spans": spans}


def _fill_template(template: str, template_words: list[str], rng: random.Random) -> str:
    choices = {
        **_PLACEHOLDER_ALPHABETS,
        "{w}": template_words,
        "{b}": range(256),
        "{t}": _TOP_LEVEL_DOMAINS,
        "{d}": DELIMITERS,
    }
    value = re.sub(
        r"[#^~`]|\{[wbtd]\}", lambda match: str(rng.choice(choices[match[0]])), template
    )
    return value.upper() if rng.random() < 0.1 else value
