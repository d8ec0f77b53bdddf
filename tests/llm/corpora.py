"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n",
    "one",
    "Ünï çödé text 😀 with odd\x00spaces\x1c\x85",
    "echo " * 70,
    "x" * 700,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, n_words: int, n_distinct: int = 5000) -> list[str]:
    return [f"w{rng.randrange(n_distinct):x}é" for _ in range(n_words)]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(1, 3))
    return words


def make_overlapping_texts(seed: int) -> list[str | None]:
    """Generate duplicates, near-duplicates, shared passages and small-vocabulary texts that overlap by chance."""
    rng = random.Random(seed)
    passage = random_words(rng, 40)
    base_texts = [random_words(rng, rng.randrange(10, 120)) for _ in range(12)]
    word_lists = [
        edited(rng, rng.choice(base_texts), rng.randrange(4)) for _ in range(50)
    ]
    word_lists += [
        random_words(rng, 9) + passage[rng.randrange(20) :] + random_words(rng, 9)
        for _ in range(25)
    ]
    word_lists += [
        random_words(rng, rng.randrange(150), n_distinct=2) for _ in range(25)
    ]
    texts = [
        "".join(word + rng.choice(" " * 30 + "\n\t") for word in words)
        for words in word_lists
    ]
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts in reverse order, using list indexes as IDs."""
    rows = list(enumerate(texts))[::-1]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)
