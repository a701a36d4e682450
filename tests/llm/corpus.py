"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string

import pyarrow as pa

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "\x00",
    "Ünï cödé \U0001f600  ",
    "y" * 70_000,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(rng, count):
    return " ".join(
        word + "." * (rng.random() < 0.1) for word in random_words(rng, count)
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return words


def documents(spark, texts, ids=None, **columns):
    """Create a DataFrame of ``texts`` with extra string ``columns``. Ids start at 0 by default."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    text = " ".join(text) if isinstance(text, list) else text or ""
    return re.findall(pattern, text.translate(_ASCII_LOWER))


def make_shingles(words, width=5):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }
