"""A batch of texts as one array of UTF-8 bytes, so that tasks need no loop over words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.hashing import hash_slices

# Arrays made from this much text stay in the processor's cache.
CHUNK_BYTES = 2**18

# The type of a list of ranges within a text. Each ends just before its ``end``.
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words of a batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)


@dataclass(frozen=True)
class Texts:
    """Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. A null text is an empty one."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """View an Arrow column of strings or bytes."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes of each text."""
        return np.diff(self.bounds)

    def chunks(self, limit: int = CHUNK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Runs of whole texts of at most ``limit`` bytes, or one longer text, with their rows."""
        first = 0
        while first < len(self):
            fitting = (
                np.searchsorted(self.bounds, self.bounds[first] + limit, "right") - 1
            )
            end = max(first + 1, int(fitting))
            bounds = self.bounds[first : end + 1]
            yield slice(first, end), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            first = end

    def between(self, low: str, high: str) -> np.ndarray:
        """Which bytes lie between two ASCII characters, ends included."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def is_space(self) -> np.ndarray:
        """Which bytes are ASCII white space."""
        return self.between("\t", "\r") | (self.data == ord(" "))

    def ascii_lower(self) -> "Texts":
        """The texts with A to Z in lower case and all else unchanged."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.bounds)

    def words(self, inside: np.ndarray | None = None) -> Words:
        """The runs of bytes flagged ``inside``; by default, of all but ASCII white space."""
        if inside is None:
            inside = ~self.is_space()
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """The byte ranges ``start:end`` of the batch, as texts of their own."""
        sizes = ends - starts
        return Texts(
            self.data[ragged.ranges(starts, sizes)], ragged.sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.Array:
        """The texts as an Arrow column of bytes."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def map_texts(
    compute: Callable[[Texts], pa.Array], text: Column | str, ddl: str
) -> Column:
    """A column of type ``ddl`` that ``compute`` makes from the texts, chunk by chunk."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for _, chunk in Texts.of(column).chunks()]
        )

    return F.arrow_udf(apply, ddl)(text)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one Arrow column of structs."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
