"""Shared ways to walk over document texts inside Spark tasks.

Rows reach the tasks as Arrow batches. They are taken in blocks of bounded text
size, so a task's memory follows the block and its longest text, not the number
of rows. Words of a whole block are hashed at once with numpy.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 1_000_000
#: Bytes that end a word: space, and tab to carriage return.
WORD_BREAKS = b" \t\n\x0b\x0c\r"


def blocks(batches: Iterator[pa.RecordBatch], text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts stay near ``block_bytes``; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        number = (np.cumsum(sizes.astype(np.int64)) - 1) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def release_memory() -> None:
    """Give free memory back to the system: the worker process waits for other tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


#: Clears what the last task of this worker process kept for tasks of its kind.
_clear_kept: Callable[[], None] | None = None


def take_over(clear: Callable[[], None] | None) -> None:
    """Start a task that keeps what ``clear`` clears: what a task of another kind kept goes."""
    global _clear_kept
    if _clear_kept and _clear_kept is not clear:
        _clear_kept()
        release_memory()
    _clear_kept = clear


def map_blocks(
    docs: DataFrame,
    per_block: Callable[[pa.RecordBatch], dict[str, object]],
    schema: T.StructType | str,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    clear: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply ``per_block`` to blocks of rows; it returns the columns of the result by name.

    A module's function ``clear`` says how to drop what ``per_block`` keeps from task to
    task; it runs once other work takes over the process.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches):
        take_over(clear)
        gc.disable()  # blocks hold many strings and no cycles; scanning them costs more than the work
        try:
            for block in blocks(batches, text, block_bytes):
                columns = per_block(block)
                arrays = [
                    c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                    for f in arrow
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
        finally:
            gc.enable()
            release_memory()

    return docs.mapInArrow(run, schema)


def with_columns(docs: DataFrame, ddl: str) -> tuple[DataFrame, T.StructType]:
    """The rows without columns named in ``ddl``, and their schema with those columns added."""
    new = T.StructType.fromDDL(ddl)
    kept = docs.drop(*new.names)
    return kept, T.StructType([*kept.schema.fields, *new.fields])


class BlockWords:
    """The words of several texts: where they lie in one buffer, and a 64-bit hash of each.

    ``table`` maps each byte before words are cut at spaces; by default every
    word break becomes a space and nothing else changes.
    """

    KEEP = bytes.maketrans(WORD_BREAKS, b" " * len(WORD_BREAKS))

    def __init__(self, texts: Sequence[bytes | None], table: bytes = KEEP):
        parts = [t or b"" for t in texts]
        self.raw = b" ".join(parts) + b" " * 9
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.offsets = np.cumsum(sizes + 1) - sizes - 1
        self.buffer = self.raw.translate(table)
        letters = np.frombuffer(self.buffer, np.uint8) != 32
        edges = np.flatnonzero(np.diff(letters, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, np.append(self.offsets, len(self.raw)))
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(parts)), self.counts)
        self.hashes = hash_spans(self.buffer, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``width`` words within one text."""
        hashes = window_hashes(self.hashes, width)
        at = np.flatnonzero(self.doc[: len(hashes)] == self.doc[width - 1 :])
        return at, hashes[at]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``buffer``, which has eight spare bytes at its end."""
    eights = np.ndarray(len(buffer) - 7, np.dtype("<u8"), buffer, strides=(1,))
    masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(1))
    which, at = np.arange(len(starts)), starts
    while len(which):
        out[which] = mix(out[which] ^ (eights[at] & masks[np.minimum(left, 8)]))
        more = left > 8
        which, at, left = which[more], at[more] + 8, left[more] - 8
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values, in order."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    return mix(out)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``width`` that begins at one of ``starts``."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + width, size), -1)
    return np.cumsum(step[:size]) > 0


def column(block: pa.RecordBatch, name: str) -> list:
    return block.column(name).to_pylist()


def column_bytes(block: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(block.column(name).type) else pa.binary()
    return block.column(name).cast(kind).to_pylist()
