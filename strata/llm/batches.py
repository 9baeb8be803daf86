"""Run a function over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text bytes handed to one call.  A longer text goes alone, whole.
PIECE_BYTES = 2_000_000


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds at most ``limit`` bytes, or one row."""
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def free_of(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``df`` whose names do not clash with ``names``, ignoring case."""
    taken = {name.lower() for name in names}
    return [c for c in df.columns if c.lower() not in taken]


def with_text_columns(
    df: DataFrame,
    text: str,
    outputs: StructType,
    compute: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Adds ``outputs``, computed from the ``text`` column, to every row.

    ``compute`` takes the texts of one piece and returns one column of values for each output.
    ``keep`` names the input columns to carry over (default: all).  An input column named like an
    output is replaced by it.
    """

    def all_rows(texts: pa.Array):
        return None, compute(texts)

    return text_rows(df, text, outputs, all_rows, keep)


def text_rows(
    df: DataFrame,
    text: str,
    outputs: StructType,
    compute: Callable[[pa.Array], tuple[Sequence[int] | None, Sequence]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Any number of rows for each text.

    As :func:`with_text_columns`, but ``compute`` also returns, for each row it makes, the number
    of the text in the piece that the row comes from (None: one row for each text, in order).
    """
    free = free_of(df, outputs.names)
    carried = [c for c in free if keep is None or c in keep]
    source = df.select(*[df[c] for c in carried], df[text].alias("_text"))
    schema = StructType([StructField(c, df.schema[c].dataType) for c in carried] + outputs.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(outputs)
        for batch in batches:
            for piece in pieces(batch, "_text"):
                rows, made = compute(piece.column("_text"))
                columns = [piece.column(i) for i in range(len(carried))]
                if rows is not None:
                    places = pa.array(rows, pa.int64())
                    columns = [c.take(places) for c in columns]
                columns += [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(made, types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
