"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

SYLLABLES = [
    "ba",
    "ne",
    "tor",
    "li",
    "qué",
    "sam",
    "du",
    "ör",
    "vin",
    "ex",
    "ga",
    "mo",
    "pel",
    "ri",
    "ux",
    "ño",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *"doc size tie rank offset _part _origin digest root first outcome key data copies words start spans kept".split(),
    *"shard slot taken block ids tree edits item_id".split(),
    "a.b",
    "back`tick",
]


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate `num_words` words of text, with 12 words per sentence and 5 sentences per line."""
    words = generate_words(seed, num_words)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls, empty and whitespace-only texts, a duplicate row, a duplicate ID, special characters and a very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\n"),
    (None, generate_text("no id", 60)),
    (None, None),
    (903, generate_text("twice", 70)),
    (903, generate_text("twice", 70)),
    (904, generate_text("one id", 50)),
    (904, generate_text("two texts", 55)),
    (
        905,
        "𝔘ni code\x00 😀  x\x0b\x0cİſK\x1c\x85 it's  <|endoftext|>\n\n "
        + generate_text("odd", 40)
        + " \n",
    ),
    (-906, generate_text("long", 60_000)),
]


def documents(spark, rows, clashing=False, partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) tuples, adding `CONFLICTING_COLUMN_NAMES` if `clashing`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    if clashing:
        columns |= {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def id_order(doc_id):
    return (doc_id is None, doc_id)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
