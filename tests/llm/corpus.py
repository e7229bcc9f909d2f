"""Helpers for building small test corpora. All words, pages and labels are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.llm.tables import SCHEMAS

DOCS_SCHEMA = "doc_id bigint, text string"

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa té vi wo zü".split()


def table(rows, schema):
    """Build an Arrow table from rows and a schema of the form ``name type, ...``."""
    fields = [
        (name, _TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    ]
    return pa.table(
        [[row[i] for row in rows] for i in range(len(fields))], pa.schema(fields)
    )


def create_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from rows."""
    return spark.createDataFrame(table(list(rows), schema)).coalesce(2)


def write_tables(folder, **tables):
    """Write the input tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(table(rows, SCHEMAS[name]), Path(folder) / f"{name}.parquet")
    return str(folder)


def generate_words(seed, num_words):
    """Generate random synthetic words, with little overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def replace_random_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for i, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        generate_words(seed, num_edits),
    ):
        edited_words[i] = word
    return edited_words


def generate_noisy_text(seed, num_words):
    """Generate low-quality text: all caps, symbol noise or repeated words."""
    words = generate_words(seed, num_words)
    if seed % 3 == 0:
        return " ".join(word.upper() + "!!" for word in words)
    if seed % 3 == 1:
        return " ".join(word + "#$%"[len(word) % 3] * 3 for word in words)
    return " ".join(words[i // 10] for i in range(num_words))


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+"):
    """Split text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def as_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, df.collect()), key=repr)


def in_order(rows):
    """Sort expected rows in the same order as :func:`as_tuples`."""
    return sorted(map(tuple, rows), key=repr)
