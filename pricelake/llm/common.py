"""What the corpus operators share: word rules, stored tables, per-text work."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.session import run_dir

# A word is a run of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# ASCII capitals to small letters; other letters stay as they are.
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

ARROW_TYPES = {
    "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "array<boolean>": pa.list_(pa.bool_()), "array<array<bigint>>": pa.list_(pa.list_(pa.int64())),
    "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps start from the stored rows: nothing before them runs again, also
    when an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that few texts and results are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, column: str, make: Callable[[], Callable], fields: str) -> DataFrame:
    """Replace the text ``column`` by ``fields`` (a DDL string) computed from each whole text.

    ``make`` is called once per task and returns the function from a text (or
    None) to a tuple of values. The other columns of ``df`` pass through; one
    that has the name of a new field is replaced.
    """
    new = StructType.fromDDL(fields)
    types = [ARROW_TYPES[f.dataType.simpleString()] for f in new]
    kept = [c for c in df.columns if c not in new.names and c != column]
    out = StructType([*df.select(*map(quoted, kept)).schema, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = made_for_task(make)
        for batch in slices(batches):
            rows = [compute(text) for text in batch.column(len(kept)).to_pylist()]
            arrays = [pa.array(v, type=t) for v, t in zip(zip(*rows), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=out.names)

    return df.select(*map(quoted, kept), F.col(quoted(column)).alias("_text")).mapInArrow(run, out)


LAST_BUILT: dict[tuple, object] = {}
USED: set[tuple] = set()  # what the current task takes from LAST_BUILT


def per_worker(build: Callable, shared: Broadcast, *options):
    """``build`` called with a shared value, once for all tasks that a Python worker runs in a row.

    A worker keeps only the last result and drops it before it builds another,
    so the operators of a pipeline don't add up in its memory.
    """
    key = build, shared, options
    if key not in LAST_BUILT:
        LAST_BUILT.clear()
        LAST_BUILT[key] = build(shared.value, *options)
    USED.add(key)
    return LAST_BUILT[key]


def drop_built() -> None:
    """Free what the worker keeps for another operator."""
    LAST_BUILT.clear()


def made_for_task(make: Callable[[], Callable]) -> Callable:
    """What ``make`` returns. If it takes nothing that the worker keeps, the worker drops that."""
    USED.clear()
    made = make()
    if not USED:
        drop_built()
    return made


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return f"`{name.replace('`', '``')}`"


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    checksum = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))
    return F.coalesce(checksum % 4 == 2, F.lit(False))
