"""Character classification and helpers for processing Arrow text columns in bounded chunks."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word characters come last so a single comparison identifies them. LOWER includes caseless letters.
OTHER, SPACE, DIGIT, PUNCTUATION, SYMBOL, MARK, LOWER, UPPER = CLASSES = range(8)

_CLASS_OF_CATEGORY = {
    "Z": SPACE,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "M": MARK,
    "L": LOWER,
}
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_MARKUP_SIGNS = "#%&*@\\_{}"
# All letters are below this code point.
_TABLE_SIZE = 0x34000


class CharacterClasses:
    """Maps code points to character classes. Create one instance per task."""

    def __init__(self):
        categories = map(unicodedata.category, map(chr, range(_TABLE_SIZE)))
        classes = (
            UPPER if c == "Lu" else _CLASS_OF_CATEGORY.get(c[0], OTHER)
            for c in categories
        )
        self._table = np.fromiter(classes, np.uint8)
        self._table[code_points("\t\n\v\f\r")] = SPACE
        self._table[code_points(_MARKUP_SIGNS)] = SYMBOL

    def __call__(self, char_codes: np.ndarray) -> np.ndarray:
        return self._table.take(char_codes, mode="clip")


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` each, never splitting a single text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return iter_run_slices((np.cumsum(sizes) - sizes) // max_bytes)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating nulls as empty."""
    binary = texts.cast(pa.large_binary())
    for chunk in byte_slices(binary, 2**20):
        yield from binary[chunk].fill_null(b"").to_pylist()


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string; nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return (data.decode(errors="replace") for data in iter_utf8(texts))


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
