"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(spark, schema, rows):
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_df(spark, "doc_id long, text string", rows)


def with_extra_columns(df, *names):
    return df.withColumns({name: lit("extra") for name in names})


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def make_unique_words(prefix, count, start=0):
    """Return ``count`` distinct space-separated words, each ``prefix`` plus a sequence number."""
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


def generate_prose(seed, word_count):
    """Generate deterministic sentences of pseudo-words from ``seed``."""
    rng = random.Random(seed)
    syllables = "ta ren ing so mel ur the an ion ka".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, word_count, 11)
    )
    return " ".join(sentences)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")
