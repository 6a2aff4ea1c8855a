"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from sqlassay.sources.small_tables import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "fi": "kk aa ll ii ssa nen uu lä yö tt ko va".split(),
    "ru": "ст но то на ен ов ни ра во ко ро ль".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row count fold host path label labels digest family seeds matches draw keep class_id offset".split()


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    """Generate random words. One-syllable words are frequent, like function words, and long words are rare."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "en") -> str:
    return " ".join(words(rng, count, language))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng, 1, "fi")
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark, texts):
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


# A Thue-Morse word and its complement, whose polynomial hashes modulo 2 ** 64 collide for every odd base.
HASH_COLLISION_WORDS = [
    "".join(letters[index.bit_count() % 2] for index in range(2048))
    for letters in ("ab", "ba")
]
LONG_TEXT = generate_text(random.Random(0), 150_000)
EDGE_CASE_TEXTS = {
    -(2**63): None,
    -1: "",
    2: " \t\n",
    3: "12 !? 😀",
    4: "x" * 300_000,
    5: LONG_TEXT,
    6: "Straße\0 ΟΔΟΣ\xa0道 İı",
    7: "the same row twice",
    8: "the greater of two texts with one id",
    2**63 - 1: "the same row twice",
}


def create_edge_case_documents(spark):
    """Build a DataFrame of ``EDGE_CASE_TEXTS`` plus a duplicate row, a duplicate ID and a null ID, with all-null columns and conflicting column names."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (7, EDGE_CASE_TEXTS[7]),
        (8, "a lesser text"),
        (None, "no id"),
    ]
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {extra_columns_ddl}"
    return create_small_df(
        spark,
        [(*row, None, None, None, *CONFLICTING_COLUMN_NAMES, "dotted") for row in rows],
        schema,
    )
