"""Small test corpora. All text is synthetic, including the toxic examples."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvß" for vowel in "aeioué"]
# Column names the operators use internally, plus one that requires quoting.
_CONFLICTING_COLUMNS = (
    "own document outcome text_hash score sentences label kept component_id group shard size "
    "position virtual_slot dropped n_lines n_dropped suspects spans n_words n_hit is_clean words "
    "lines length offset ids start key stratum count col row a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Two  Words\n",
    "ÀÉ İß ΣΑΣ, 日本語。 🌧 no break \u0085 é",
    "it's  'quoted',\n\n 12,345.6 <|endoftext|> a.b..c ,\x00\x1c #$%&",
]


def random_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random words from the given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Assign ids from 0 and add edge-case texts, a very long text, extreme ids and a duplicate."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, random_text("long", 60_000)]))
    return [
        *rows,
        (-(2**63), random_text("least", 12)),
        (2**63 - 1, random_text("most", 12)),
        rows[0],
    ]


def make_corpus(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition corpus, adding a null-id row and columns with conflicting names."""
    null_id_row = (
        None,
        "A row without an id is no document.",
        *[None] * (ddl.count(",") - 1),
    )
    documents = make_df(spark, [*rows, null_id_row], ddl).repartition(3)
    return documents.select(
        "*", *(lit("clash").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def make_empty_corpus(spark: SparkSession, ddl: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create an empty corpus DataFrame."""
    return make_df(spark, [], ddl)


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
