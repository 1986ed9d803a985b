"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised, ended with an end-of-text id, and cut only where one alone is
longer than a sequence. The pieces are then packed by sums of squares: a piece goes where
the squared counts of open sequences per residual gap add up to least afterwards. That
rule keeps gaps of all lengths open instead of piling up many equal ones that nothing
fits. Pieces are placed in order of falling length, and equal outcomes go to the smallest
gap.

Packing is sequential, so pieces are dealt by hash into groups of about
:data:`GROUP_ROWS` that are packed apart. Each group leaves about one sequence partly
filled, far below a thousandth of its sequences.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import byte_level_vocabulary, slices, text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
GROUP_ROWS = 20_000
#: The same for groups that carry token ids, all of which a task holds at once.
GROUP_ROWS_WITH_IDS = 2_000
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def character_kinds() -> np.ndarray:
    """For each code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    kinds = {"L": 1, "N": 2}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], 3) for c in range(0x110000)], np.uint8)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
    return table


class TextEncoder:
    """Token ids of whole texts as ``tokenizers`` gives them, in a fraction of the time.

    It serves vocabularies that mark word ends (``</w>``) and split lower-case text into
    runs of letters, single digits, runs of other marks and English contractions. Numpy
    finds where those end in a whole text at once and puts a zero byte there, and
    ``tiktoken`` merges the runs by the vocabulary's ranks, in which the zero byte stands
    for the word end. The few texts that this can't be sure of, and all texts for other
    vocabularies, go through ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str, kinds: np.ndarray):
        import tiktoken

        self.tokenizer_json, self.kinds = tokenizer_json, kinds
        self.merges = None
        if json.loads(tokenizer_json)["model"].get("end_of_word_suffix") == "</w>":
            ranks = {e.replace(b"</w>", b"\0"): i for e, i in byte_level_vocabulary(tokenizer_json).items()}
            self.merges = tiktoken.Encoding("words", pat_str=r"[^ \x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self):
        """Read when a text first needs it, since it takes more memory than all the rest."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> np.ndarray:
        # "<|" may open a special token, and a capital sigma's lower case depends on its place.
        if self.merges is None or "\0" in text or "<|" in text or "\u03a3" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        text = unicodedata.normalize("NFC", text).lower()
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = np.append(self.kinds[points], np.uint8(0))
        last = (kind[:-1] != 0) & ((kind[:-1] != kind[1:]) | (kind[:-1] == 2))
        if "'" in text:
            for m in _CONTRACTION.finditer(text):
                # Within a longer run of marks the apostrophe is one of them.
                if m.start() == 0 or kind[m.start() - 1] != 3 or last[m.start() - 1]:
                    last[m.start() : m.end()] = False
                    last[m.end() - 1] = True
        marked = np.insert(np.where(kind[:-1] == 0, np.uint32(32), points), np.flatnonzero(last) + 1, 0)
        return np.array(self.merges.encode_ordinary(marked.astype("<u4").tobytes().decode("utf-32-le")), "<u4")


def tokenized_pieces(
    docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Each document's tokens in pieces of at most ``sequence_tokens``.

    ``start`` counts the document's ids before the piece and ``ids_crc32`` is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers. ``keep_ids`` adds them as ``ids``.
    """
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    kinds = character_kinds()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, kinds)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoder.encode(text), END_OF_TEXT).astype("<u4")
                for i, start in enumerate(range(0, len(ids), sequence_tokens)):
                    part = ids[start : start + sequence_tokens]
                    row = (doc_id, i, start, len(part), zlib.crc32(part))
                    rows.append((*row, part.astype("i4")) if keep_ids else row)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), k) for c, k in zip(zip(*rows), types)], names[: len(rows[0])]
                )
            del batch

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(pieces, schema)


def copy_numbers(keys: pa.Table) -> np.ndarray:
    """For each row of a sorted table how many equal ones stand before it; NULLs are equal."""
    first = np.zeros(len(keys), bool)
    for column in keys.columns:
        for values in (column.is_null(), pc.fill_null(column, 0)):
            values = values.to_numpy()
            first[1:] |= values[1:] != values[:-1]
    at = np.arange(len(keys))
    return at - np.maximum.accumulate(np.where(first, at, 0))


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece; lengths are from 1 to ``capacity``."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, never = 0, np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        gaps = count[length:]
        # Half of what the sum of squares changes by when gap g becomes g - length; gap 0
        # is a full sequence, which no longer counts.
        change = count[: capacity + 1 - length] - gaps + 1
        change[0] = -gaps[0]
        change[gaps == 0] = never
        best = int(np.argmin(change))
        if change[best] == never:
            number, gap, made = made, capacity, made + 1
        else:
            gap = length + best
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(number)
            count[gap - length] += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """A place in a training sequence for every piece of every document.

    Returns the columns of :func:`tokenized_pieces` with ``sequence_id`` and ``offset``,
    the piece's place in it. A sequence has no gaps: the offset of each piece is the sum of
    the lengths before it. An empty or NULL text is a piece of one end-of-text id. Rows
    with equal or no ``doc_id`` are packed like others, but no sequence gets two copies of a
    piece: first copies are packed together, then second ones, and so on. Other columns are
    ignored.
    """
    groups = max(1, -(-docs.count() // (GROUP_ROWS_WITH_IDS if keep_ids else GROUP_ROWS)))
    pieces = tokenized_pieces(docs, tokenizer_json, sequence_tokens, keep_ids)

    def pack(rows: pa.Table) -> pa.Table:
        key = ["doc_id", "piece", "ids_crc32"]
        # Only the keys are put in order, so the ids aren't held twice.
        order = pc.sort_indices(rows.select(key), sort_keys=[(name, "ascending") for name in key])
        copy = copy_numbers(rows.select(key).take(order))
        lengths, made = rows.column("length").to_numpy(), 0
        number, offset = np.zeros((2, len(rows)), np.int64)
        for at in np.split(order.to_numpy()[np.argsort(copy, kind="stable")], np.cumsum(np.bincount(copy))[:-1]):
            placed, offset[at] = place_by_squares(lengths[at], sequence_tokens)
            number[at] = placed + made
            made += placed.max() + 1
        number += rows.column("_group").to_numpy() << 32
        rows = rows.drop_columns(["_group"]).append_column("offset", pa.array(offset))
        return rows.append_column("sequence_id", pa.array(number))

    schema = PIECES + (", ids array<int>" if keep_ids else "") + ", offset long, sequence_id long"
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups).cast("long"))
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(pack, schema)
