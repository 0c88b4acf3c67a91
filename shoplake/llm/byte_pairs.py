"""Byte-pair encoding and decoding with forced boundaries.

A merge can only join two bytes that stand side by side inside some token of
the vocabulary. Wherever a text has a byte pair that no token contains, no
token can cross, so the text may be cut there for certain and its fragments
encoded independently. Fragments repeat a lot (most are a word with its
blank), so each worker encodes a fragment once and joins the stored ids.

The tokenizer also splits texts by a pattern before it merges. Its only look
ahead is at the end of a run of white space, so a cut is made only where white
space follows something else: there the pattern splits as well, on its own.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shoplake.session import ship_package

#: White space beyond ASCII, whose last bytes look like those of letters: such texts stay whole.
WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
#: How the tokenizer splits a text before it merges.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Fragments a worker remembers, about 40 MB; then it starts anew.
REMEMBERED = 200_000


def byte_of_symbol() -> dict[str, int]:
    """The vocabulary writes each byte as one printable character: itself, or the next from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes texts to ids and ids to texts with one vocabulary (a tokenizer's JSON as a string).

    The vocabulary must be byte-level, with ids in the order of its merges.
    """

    def __init__(self, tokenizer_json: str):
        from tiktoken import Encoding

        parts = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        vocab = {t: i for t, i in parts["model"]["vocab"].items() if t not in special}
        merged = [m if isinstance(m, str) else " ".join(m) for m in parts["model"]["merges"]]
        order = [vocab[m.replace(" ", "")] for m in merged]
        if order != sorted(order) or (order and order[0] < 256):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items()}
        self.pieces = Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.may_join = np.zeros((256, 256), bool)
        for token in self.bytes_of.values():
            pair = np.frombuffer(token, np.uint8)
            self.may_join[pair[:-1], pair[1:]] = True
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        #: Byte pairs between which a text can be cut.
        self.cuts = ~self.may_join & ~space[:, None] & space[None, :]
        self.known: dict[bytes, bytes] = {}

    def fragments(self, text: str) -> list[bytes]:
        """The text's UTF-8 bytes, cut at every certain boundary."""
        raw = text.encode()
        if len(raw) < 2 or (not text.isascii() and WIDE_SPACE.search(text)) or "\x1c" in text:
            return [raw]
        codes = np.frombuffer(raw, np.uint8)
        at = (np.flatnonzero(self.cuts[codes[:-1], codes[1:]]) + 1).tolist()
        return [raw[i:j] for i, j in zip([0, *at], [*at, len(raw)], strict=True)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start and end in it."""
        split = [self.fragments(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for f in {f for fragments in split for f in fragments if f not in self.known}:
            ids = self.pieces.encode(f.decode(), allowed_special="all")
            self.known[f] = array("i", ids).tobytes()
        ids = [b"".join(map(self.known.__getitem__, fragments)) for fragments in split]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return np.frombuffer(b"".join(ids), np.int32), ends

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(digest: str, tokenizer_json) -> BytePairCodec:
    return BytePairCodec(tokenizer_json.value["json"])


class _Vocabulary:
    """A broadcast vocabulary that the workers' cache can tell from others."""

    def __init__(self, spark, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.digest = hashlib.sha256(text.encode()).hexdigest()
        self.shared = spark.sparkContext.broadcast({"json": text})

    def codec(self) -> BytePairCodec:
        return _codec(self.digest, self.shared)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids``: each whole text as token ids.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the driver. The ids are
    those the tokenizer gives the whole text, without added special tokens. A NULL text counts as
    empty and has no ids. A column of ``docs`` named like ``ids`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = _Vocabulary(spark, tokenizer)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != ids.lower()])
    own = text if text in kept.columns else None
    if own is None:
        raise ValueError(f"{text!r} cannot be both the text and the ids")
    at = kept.columns.index(own)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                found, ends = codec.encode([t or "" for t in part.column(at).to_pylist()])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))])
    return kept.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``text``: the text that the token ids of a row stand for.

    NULL ids decode to the empty text. A column of ``encoded`` named like ``text`` is replaced.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    vocabulary = _Vocabulary(spark, tokenizer)
    kept = encoded.select(
        *[F.col(f"`{c}`") for c in encoded.columns if c.lower() != text.lower()]
    )
    at = kept.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                texts = [codec.decode(x or []) for x in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text]
                )

    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField(text, StringType())]))


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text, and with the text that these ids stand for in its place.

    As ``encode_texts`` and then ``decode_ids``, but one worker does both and lets go of the fragments
    it remembers when a partition ends.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = _Vocabulary(spark, tokenizer)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in (ids.lower(), text.lower())], F.col(f"`{text}`"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 250):
                    part = batch.slice(start, 250)
                    found, ends = codec.encode([t or "" for t in part.columns[-1].to_pylist()])
                    texts = [codec.decode(found[i:j].tolist()) for i, j in zip(ends, ends[1:], strict=False)]
                    column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
                    columns = [*part.columns[:-1], column, pa.array(texts, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], ids, text])
        finally:
            codec.known.clear()

    schema = [*kept.schema.fields[:-1], StructField(ids, ArrayType(IntegerType())), StructField(text, StringType())]
    return kept.mapInArrow(both, StructType(schema))
