"""Column expressions over texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The runs of characters other than blank, tab and line breaks; none for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def number_words(texts: list[bytes], plain: bytes) -> tuple[pa.Array, np.ndarray]:
    """(sorted words, each followed by a blank; the texts as numbers of words from 1, 0 at every end).

    ``plain`` translates bytes first: to blanks between words, and to line breaks where a piece of text
    ends. Each text ends with a 0.
    """
    whole = b"".join(t.translate(plain).replace(b"\n", b" \n ") + b" \n " for t in texts)
    ends = np.flatnonzero(np.frombuffer(whole, np.uint8) == 32) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(whole)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
    tokens = tokens.filter(pa.array(np.diff(offsets) > 1)).dictionary_encode()
    order = pc.sort_indices(tokens.dictionary).to_numpy()
    end = pc.equal(tokens.dictionary, b"\n ").to_numpy(zero_copy_only=False)
    order = np.concatenate([order[end[order]], order[~end[order]]])
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return tokens.dictionary.take(pa.array(order[1:])), number[tokens.indices.to_numpy()]
