"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from roadtally.sources.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an re on st ing tion ly wh sh".split(),
    "fr": "é è eau oi ou aux ier que ç ê ment elle".split(),
    "de": "sch ei ung ch keit ü ä ß ge ver zu pf".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "Ünï çödé 😀 日本語 text",
    "a\x00b\r\nc\x0bd",
    "\n\nend\n",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words of one to four syllables, with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{i}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(3)
