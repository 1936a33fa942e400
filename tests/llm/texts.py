"""Helpers for generating synthetic test documents."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ra ri mo".split(),
    "sch": "sch ung keit ber ach ei ü ö ß lich ver ge".split(),
    "eau": "eau ment ç é è ou oi que tion ier le aux".split(),
    "ру": "ру ско да не жи зн ть ый ов ка по сл".split(),
}


def generate_words(seed, n_words: int, language: str = "ka") -> list[str]:
    """Generate random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words: int, language: str = "ka") -> str:
    return " ".join(generate_words(seed, n_words, language))


def make_documents_df(spark, texts):
    """Create a multi-partition DataFrame of (doc_id, text), with IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(3)


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
