"""Apply vectorized functions to a text column in blocks of a few MB, never splitting a text."""

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gatesight.schema import Schema, to_ddl

# Takes a block of non-null texts and returns one value per text for each output column.
Kernel = Callable[[pa.Array], Mapping[str, object]]

BLOCK_BYTES = 2 * 2**20
CODE_POINT_DTYPE = np.dtype("<u4")
CODE_POINT_COUNT = 0x110000

# Spark's default batches of thousands of rows suit short values; long texts can exhaust the heap.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}


@dataclass(frozen=True)
class TextFunction:
    """A vectorized text function and its output schema. `start` builds the kernel once per task."""

    schema: Schema
    start: Callable[[], Kernel]
    block_bytes: int = BLOCK_BYTES


def use_small_batches(spark: SparkSession) -> None:
    """Apply `SMALL_BATCH_CONF` to the session without overriding explicitly set values."""
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row even with a downstream filter."""
    fields = F.inline(F.array(struct_column))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in other_columns), fields
    )


def with_text_columns(df: DataFrame, text: str, *functions: TextFunction) -> DataFrame:
    """Add the columns that `functions` compute from the text column, treating null as empty.

    Only the text column is sent to Python workers, once for all functions, with no shuffle.
    """
    output_schema = StructType.fromDDL(
        ", ".join(to_ddl(func.schema) for func in functions)
    )
    fields = list(to_arrow_type(output_schema))
    block_bytes = min(func.block_bytes for func in functions)

    @F.arrow_udf(output_schema)
    def annotate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernels = [func.start() for func in functions]

        def apply_kernels(block: pa.Array) -> pa.Array:
            columns = ChainMap(*(kernel(block) for kernel in kernels))
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            return pa.StructArray.from_arrays(arrays, fields=fields)

        for batch in batches:
            yield pa.concat_arrays(
                [apply_kernels(block) for block in iter_text_blocks(batch, block_bytes)]
            )
        # Python workers are reused across tasks and would otherwise retain freed memory while idle.
        pa.default_memory_pool().release_unused()

    return with_struct_fields(df, annotate(text_or_empty(text)))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `block_bytes`, or larger if a single text exceeds that."""
    sizes = pc.binary_length(texts).to_numpy()
    block_ids = (sizes.cumsum(dtype=np.int64) - sizes) // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block of texts, in order.

    `distinct` holds each unique word's code points as bytes, so expensive work runs once per unique
    word. For each word, `entries` is its index in `distinct`, `owners` is the index of its text,
    and `starts` and `ends` are code point offsets within that text. `offsets` delimits the words of
    each text.
    """

    distinct: pa.Array
    entries: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: np.ndarray) -> "Words":
        """Tokenize texts into maximal runs of one character class; class 0 marks separators."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "".join(strings).encode("utf-32-le"), CODE_POINT_DTYPE
        )
        text_offsets = np.cumsum([0, *map(len, strings)])
        char_classes = class_table.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(char_classes[bounds[:-1]])
        starts = bounds[word_indices]
        ends = bounds[word_indices + 1]
        buffers = [
            None,
            pa.py_buffer(bounds * CODE_POINT_DTYPE.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        encoded = segments.take(word_indices).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        text_starts = text_offsets[text_indices]
        word_ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            word_ids,
            text_indices,
            starts - text_starts,
            ends - text_starts,
            offsets,
        )
