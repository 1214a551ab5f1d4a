"""Apply vectorised functions to DataFrame text columns, in blocks sized independently of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dewline.llm.arrays import lengths_to_offsets, portions

BLOCK_BYTES = 1 << 20
# Added to each row's size to account for work that is per row rather than per byte.
_ROW_OVERHEAD_BYTES = 512
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BlockFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


@dataclass(frozen=True)
class TextBuffer:
    """Multiple texts in one contiguous byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a buffer from a string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall within each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. Spark allows invalid UTF-8 in strings."""
    raw = column.cast(pa.large_binary()).fill_null(b"")
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in raw.to_pylist()],
            pa.large_string(),
        )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: int | str, max_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``max_size`` bytes or list elements in ``column``.

    An oversized value gets its own block.
    """
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = pc.list_value_length(values)
        else:
            sizes = pc.binary_length(values.cast(pa.large_binary()))
        for row_slice in portions(
            sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_size
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on text data while limiting the executors' off-heap memory usage.

    Spark allows batches of up to 64 MB and buffers each several times when sending it to Python, so this sets a lower
    session limit unless one is already configured. Workers are reused across tasks, so unused memory is released
    before and after each task.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(4 * BLOCK_BYTES))

    def apply_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply_with_cleanup, schema)


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_record_batch(
    schema: StructType, columns: Sequence[pa.Array | np.ndarray | list]
) -> pa.RecordBatch:
    """Build an Arrow record batch with the column names and types of a Spark schema."""
    arrow_types = [to_arrow_type(field.dataType) for field in schema]
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, arrow_types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema.names)


def add_columns(
    df: DataFrame,
    source_col: str,
    added_schema: StructType,
    func: BlockFunction,
    block_bytes: int = BLOCK_BYTES,
    keep_source: bool = True,
) -> DataFrame:
    """Append the columns in ``added_schema``, computed by applying ``func`` to each block of ``source_col``.

    All columns are serialised to the Python worker, so select only the required ones first.
    """
    dropped_names = {
        name.lower()
        for name in (
            added_schema.names if keep_source else [*added_schema.names, source_col]
        )
    }
    source_index = [name.lower() for name in df.columns].index(source_col.lower())
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in dropped_names
    ]
    # Rename columns by position so that arbitrary column names are safe.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    schema = StructType(
        [*(positional_df.schema[index] for index in passthrough_indices), *added_schema]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, source_index, block_bytes):
            results = to_record_batch(added_schema, func(block.column(source_index)))
            yield pa.RecordBatch.from_arrays(
                [*block.select(passthrough_indices).columns, *results.columns],
                schema.names,
            )

    return map_batches(positional_df, append_columns, schema).toDF(
        *(df.columns[index] for index in passthrough_indices), *added_schema.names
    )


def pack_row(df: DataFrame, *output_cols: str) -> Column:
    """Pack all columns except ``output_cols`` into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(
        *(
            col("`" + name.replace("`", "``") + "`")
            for name in df.drop(*output_cols).columns
        )
    ).alias("row")


def text_digest(text: Column | str) -> Column:
    """Return a ``digest`` join key: the first 128 bits of the text's SHA-256. Nulls are treated as empty."""
    return substring(sha2(coalesce(text, lit("")), 256), 1, 32).alias("digest")
