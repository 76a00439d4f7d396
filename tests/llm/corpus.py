"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SYLLABLES = "the an ing er on re st ou ble tion é ün ño ça sch".split()

# Synthetic texts that catch code confusing bytes, UTF-16 code units and code points, or types of whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "One  TWO\tthree\n\n four ",
    "it's   we'll 'RE don't ''s",
    "ΟΔΟΣ Σ İstanbul STRAẞE ſ K",
    "e\u0301 cafe\u0301 \u0301 \u1100\u1161 A\u030a",
    "no\u00a0break\u2003em\x85next\x1cfile\u180e\u200bzero",
    "😀 emoji 👩\u200d👩\u200d👧 𝒜𝒷𝒸 日本語のテキスト ١٢٣ ½",
    "new \U00010d50\U00016ea0\U000323b0\u1c89 letters",
    "nul\x00inside\x00\x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "fingerprint identity root key salt block bucket computed Computed_ masked hits SCORE secrets n_tokens n_words"
    " item_ids words terms toxic count segment place shard rank record_id payload original odd.name"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, num_partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(num_partitions)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with extra columns to catch name collisions in operators."""
    return with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def make_edge_case_rows(
    texts: Iterable[str | None] = (),
) -> list[tuple[int | None, str | None]]:
    """Assign sparse ids to ``texts``, the edge cases and a very long text, then add duplicate and null-id rows."""
    rows = [
        (7 * i - 20, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(40_000, -1)])
    ]
    return [
        *rows,
        (2**62, generate_text(30, 991)),
        (2**62, generate_text(30, 991)),
        (None, generate_text(30, 992)),
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` as a multiset of rows, converting arrays and structs to tuples."""
    return Counter(
        _to_hashable(row) for row in df.select(*columns).toArrow().to_pylist()
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
