"""Small corpora. All texts are made up for the tests."""

import random
import string

import pyarrow as pa

from spendlake.llm.tables import DOCUMENTS_SCHEMA

# Names that collide with the columns created by the operators.
CONFLICTING_COLUMNS = """
    row rank digest copies content doc_key line line_hash line_numbers lines lines_removed new score
    lang_pred rejected spans node label first fingerprint bytes bands kept words shingle position
    piece start length ids offset sequence_id size item draw passage count word repeated_key
""".split()

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}


def table(spark, schema_ddl, rows):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    fields = [column.split() for column in schema_ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows):
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def random_words(num_words, seed, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def random_text(num_words, seed, letters=string.ascii_lowercase):
    return " ".join(random_words(num_words, seed, letters))


LONG_TEXT = random_text(330_000, seed="long")

# Covers nulls in every column, empty texts, a text longer than a slice, and duplicate rows, IDs
# and texts.
EDGE_CASE_ROWS = [
    (1, "The same few words, once again.", "en", "a", 31),
    (1, "The same few words, once again.", "en", "a", 31),
    (1, "Another text under the first id", "en", "b", 31),
    (2, "The same few words, once again.", None, None, None),
    (None, "The same few words, once again.", "en", "c", 31),
    (None, "Größe, 日本語 and 🙂 without an id", "de", "c", 30),
    (3, None, "en", "a", 0),
    (4, "", "en", "a", 0),
    (5, " \t\r\n", None, "b", 4),
    (6, LONG_TEXT, "en", "d", len(LONG_TEXT)),
    (None, None, None, None, None),
]
