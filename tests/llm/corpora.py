"""Build small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": ["th", "ing", "er", "st", "ly", "wh", "ou", "ed"],
    "south": ["ción", "os", "ña", "do", "rr", "ue", "ía", "ez"],
    "east": ["ко", "ст", "ов", "ни", "ра", "ть", "ж", "ы"],
    "west": ["eau", "é", "oi", "que", "er", "ou", "ê", "ment"],
}

# Column names that collide with the operators' internal columns or need escaping.
CLASHING_COLUMNS = [
    "digest",
    "node",
    "root",
    "row",
    "size",
    "words",
    "variant",
    "runs",
    "count",
    "_0",
    "a.b",
    "c`d",
]


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 2,
) -> DataFrame:
    """Create a DataFrame from row tuples with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CLASHING_COLUMNS, *extra_columns])
    )


def preserves_clashing_columns(rows: list) -> bool:
    """Return whether the ``CLASHING_COLUMNS`` values are unchanged in every collected row."""
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def generate_words(seed: object, num_words: int, language: str = "north") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(seed: object, num_words: int, language: str = "north") -> str:
    """Generate random text in nine-word sentences."""
    words = generate_words(seed, num_words, language)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def to_multiset(rows, *columns: str) -> Counter:
    """Count collected rows by the given columns for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return roots
