"""Small synthetic test corpora that cover edge-case rows."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.common import prose
from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Émile's  ÉCOLE,  école ́ !?  They'll go.\n\n  ΟΔΟΣ: İstanbul  x　 y ",
    "日本語のテキスト 🙂🙂 \x00 � ▁ <s> <|endoftext|> <0x41>\x1c\x85 end.",
    "a" * 3000 + " " * 70 + "=" * 500,
]

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id ids digest size score spans decoded kept keep_id n_links component_id bucket pool start "
    "length last part turns messages vector threshold _salt"
).split()


def make_long_text(num_words: int, seed: int = 0) -> str:
    return prose.words(Random(seed), num_words, num_words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate key and a null key."""
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (100, make_long_text(40_000), "en"),
        (101, "this row comes twice", "en"),
        (101, "this row comes twice", "en"),
        (102, "two texts", "en"),
        (102, "under one key", "en"),
        (None, "a text without a key", "en"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows)).repartition(
        num_partitions
    )
