"""Helpers that the corpus operators share."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.workspace import discard, fresh_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and
#: carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a Python worker turns into objects at a time, so that a batch of very long
#: texts isn't held twice.
SLICE = 64


#: What a remembered word takes besides its characters, in bytes, and how much of that a
#: Python worker may hold.
WORD_BYTES, REMEMBERED_BYTES = 64, 12 << 20

#: Tables that :func:`materialise` wrote within the current :func:`scratch` block.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`materialise` writes within the block when it ends.

    What the block returns must have been written elsewhere by then.
    """
    paths: list[str] = []
    token = _scratch.set(paths)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in paths:
            discard(spark, path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files that every executor can read again, instead of
    from a lineage that a lost executor would have to repeat.
    """
    path = fresh_dir(df.sparkSession, name)
    if (paths := _scratch.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches again, in slices of at most :data:`SLICE` rows.

    A batch is let go before the next one is read, if the caller deletes each slice after use.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)
        del batch


def byte_level_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """The entries of a byte-level vocabulary as bytes, with their ids.

    Such files write each byte as one printable character: printable Latin-1 bytes as
    themselves, and the others, in order, as the characters from U+0100 onwards.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    entries = json.loads(tokenizer_json)["model"]["vocab"]
    special = {token["content"] for token in json.loads(tokenizer_json)["added_tokens"]}
    return {bytes(byte_of[c] for c in e): i for e, i in entries.items() if e not in special}
