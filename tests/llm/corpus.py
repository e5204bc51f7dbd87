"""Helpers for small test corpora, with synthetic text generated from random syllables."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq

_SYLLABLES = "ka lo mi ner sto vu pa ten ri zu bel od".split()
_STOP_WORDS = "the of and to a in is it".split()

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    """doc digest place line words template tokens row weight node pool first size spans
    votes signals lot language rank item offset key count""".split()
)


def sample_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(table="documents", scale="sf0.01"):
    return pq.read_table(Path(sample_dir(scale)) / f"{table}.parquet").to_pylist()


def generate_text(seed, num_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    words = (
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )
    return " ".join(words) + "."


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows.

    Adds ``CONFLICTING_COLUMNS`` and one column whose name needs quoting.
    """
    docs_df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        2
    )
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"])
    )


def assert_extra_columns_preserved(df):
    assert {
        tuple(row) for row in df.select(*CONFLICTING_COLUMNS, "`a.b c`").collect()
    } == {("extra",) * (len(CONFLICTING_COLUMNS) + 1)}
