"""Synthetic documents, labels and pages for tests, generated from an artificial vocabulary."""

import random
from itertools import product

from tillwatch.runtime import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba ké lo mü ni ro su tè vi zo".split(), repeat=3)
]

# Extra column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "count row label score size kept host first first_seen unwanted length _salt".split()


def random_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        rng.choice(VOCABULARY) + rng.choice(separators) for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with words from the vocabulary."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_documents(spark, texts, lang="xx", source="one.example"):
    """Create a documents DataFrame from a ``{doc_id: text}`` dict or a list of texts."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(
        spark,
        [
            (doc_id, text, lang, source, len(text or ""))
            for doc_id, text in id_text_pairs
        ],
        DOCUMENT_SCHEMA,
    )


def edge_case_texts() -> dict[int, str | None]:
    """Return empty, short, repetitive, very long and duplicate texts, keyed by IDs that include the bigint limits."""
    shared_text = random_text(120, "shared")
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "Two words",
        "two\twords\n",
        "a b a b a b a",
        "x" * 5000,
        "la " * 900,
        "\0\0 nul\0 \N{NO-BREAK SPACE}wide\N{EM SPACE}space \N{CITYSCAPE} É é \x1c\x85 #*$%&|<>",
        "line\n\nline\r\nline\n \n \nline",
        shared_text,
        shared_text,
        shared_text.upper(),
        replace_random_words(shared_text, 2, 0),
        f"{random_text(200, 1)} {shared_text[100:400]} {random_text(200, 2)}",
        random_text(40_000, "long"),
        *[random_text(60 + i, i) for i in range(10, 20)],
    ]
    return dict(enumerate(texts)) | {
        -(2**63): random_text(70, "lowest"),
        2**63 - 1: shared_text,
    }


def edge_case_documents(spark):
    """Create a DataFrame of ``edge_case_texts`` with duplicate rows, null values and conflicting column names.

    One extra row reuses an existing ID with a text that sorts before the original.
    """
    texts = edge_case_texts()
    extra_rows = [
        (None, random_text(80, "no id"), None, None, None),
        (3, "a lesser text", None, None, None),
    ]
    nulls_df = create_local_df(
        spark, [*extra_rows, (20, texts.pop(20), None, None, None)], DOCUMENT_SCHEMA
    )
    docs_df = (
        make_documents(spark, texts)
        .union(make_documents(spark, {12: texts[12], 0: None}))
        .union(nulls_df)
    )
    return docs_df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).coalesce(3)


def index_by_id(df, key: str = "doc_id") -> dict:
    """Collect ``df`` into a dict of rows indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
