"""Removing passages that an earlier document has, by a distributed merge of suffixes.

Of every string of :data:`WINDOW` bytes that also starts in a document with a smaller id,
all bytes go. Sorting every suffix of a corpus would find them, and would move each byte
many times over. Two observations keep the sort small:

* Each window has an anchor: of the ``ANCHOR``-byte strings in it, the one with the least
  hash. Equal windows have equal anchors at the same place, and neighbouring windows mostly
  share theirs, so there is one anchor for about 16 bytes. Only windows whose anchor occurs
  in two documents can repeat. The first step finds those anchors by their hashes alone.
* The windows of one anchor lie in one short block of text. Blocks are what gets sorted, as
  the suffix from the anchor on, followed by what stands before it.

Groups of documents sort their blocks into runs, which are front-coded, exchanged by anchor
and merged with loser trees that never compare known prefixes again. The merge also tells how
much neighbours share, and so which windows are equal from the anchor on; only what stands
before the anchor is looked up. Of equal blocks in one group only the least document's is
exchanged, so a passage with very many copies costs one entry for each group.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import slices, text_or_empty
from tarmac.llm.suffix_merge import decode_run, front_code, merge_runs

WINDOW = 50
ANCHOR = 20
#: Characters of text that make up one part, about. A task holds one part at a time.
PART_CHARS = 1 << 24
#: Anchors that a task gathers before it passes their hashes on.
GATHERED = 1 << 19
#: Places in a second text with the same id are counted from here, those in a third from twice that.
NEXT_TEXT = 1 << 32
_ODD, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each anchor, and the first and last window that it stands for.

    Windows are named by their start. Texts shorter than a window have no anchors.
    """
    if len(text) < WINDOW:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    # Hashes of 1, 2, 4, ... bytes are put together to those of ANCHOR bytes.
    with np.errstate(over="ignore"):
        power, factor, length = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), _ODD, 1
        grams, done = None, 0
        while True:
            if ANCHOR & length:
                size = len(text) - done - length + 1
                grams = power[:size] if grams is None else grams[:size] * factor + power[done : done + size]
                done += length
            if done == ANCHOR:
                break
            power = power[:-length] * factor + power[length:]
            factor, length = factor * factor, 2 * length
        grams = _mixed(grams)
    # The least hash of each window, the first one if it repeats, with its place.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = WINDOW - ANCHOR + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: reach - span], least[span - reach :])
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    last = np.append(first[1:], len(places)) - 1
    starts = places[first]
    return _mixed(grams[starts]), starts, first, last


def _packed(*columns: np.ndarray) -> list[bytes]:
    """Integers with their first bytes together, then their second ones, and so on.

    Ids and places have few distinct high bytes, which then compress to nearly nothing.
    """
    return [np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns]


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(x, kind) for x in table.column(name).to_pylist())])


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part number with the places of its members."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    yield from zip(parts.tolist(), np.split(order, starts[1:]))


class _Parts:
    """Deals anchors and documents into ``2 ** bits`` parts by hash.

    Anchors are told apart by 32 bits more than that. Those that are confused only cost a
    comparison.
    """

    def __init__(self, bits: int):
        self.bits = bits

    def name(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(32 - self.bits)

    def of_anchor(self, names: np.ndarray) -> np.ndarray:
        return (names >> np.uint64(32)).astype(np.int64)

    def of_document(self, ids: np.ndarray) -> np.ndarray:
        return self.of_anchor(self.name(_mixed(ids.astype(np.int64).view(np.uint64))))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


ANCHORS = pa.schema([("part", pa.int64()), ("names", pa.binary()), ("ids", pa.binary()), ("found", pa.bool_())])


def _found(names: np.ndarray, ids: np.ndarray, parts: _Parts) -> list[tuple]:
    """Recurring anchors as rows of :data:`ANCHORS`, dealt by document."""
    return [(part, *_packed(names[at], ids[at]), True) for part, at in _by_part(parts.of_document(ids))]


def _gather_anchors(parts: _Parts):
    """Passes on each anchor once for a task, with its document if it is the only one.

    Anchors in several documents of the task are known to recur. They are found already,
    and only their presence is passed on.
    """

    def emit(names: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((ids, names))
        names, ids = names[order], ids[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        sizes = np.diff(np.append(first, len(names)))
        several = ids[first] != ids[first + sizes - 1]
        recur = np.repeat(several, sizes)
        rows = _found(names[recur], ids[recur], parts)
        names, ids = names[first], ids[first]
        for part, at in _by_part(parts.of_anchor(names)):
            # Anchors without an id of their own stand behind those with one.
            at = np.concatenate([at[~several[at]], at[several[at]]])
            rows.append((part, *_packed(names[at].astype(np.uint32), ids[at[~several[at]]]), False))
        return _rows(rows, ANCHORS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, size = [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.unique(parts.name(anchors(text.encode())[0]))
                names.append(found)
                ids.append(np.full(len(found), doc_id, np.int64))
                size += len(found)
            if size > GATHERED:
                yield emit(np.concatenate(names), np.concatenate(ids))
                names, ids, size = [], [], 0
        if size:
            yield emit(np.concatenate(names), np.concatenate(ids))

    return gather


def _match_anchors(parts: _Parts):
    """Of one part's anchors those that were passed on more than once, dealt by document."""

    def match(key: tuple, table: pa.Table) -> pa.Table:
        if key[1].as_py():
            return table
        names, ids, own = [], [], []
        for n, i in zip(table.column("names").to_pylist(), table.column("ids").to_pylist()):
            n, i = _unpacked(n, np.uint32), _unpacked(i, np.int64)
            names.append(n)
            ids.append(np.append(i, np.zeros(len(n) - len(i), np.int64)))
            own.append(np.arange(len(n)) < len(i))
        names, ids = np.concatenate(names), np.concatenate(ids)
        _, group, count = np.unique(names, return_inverse=True, return_counts=True)
        recur = (count[group] > 1) & np.concatenate(own)
        names = names[recur].astype(np.uint64) | np.uint64(key[0].as_py() << 32)
        return pa.Table.from_batches([_rows(_found(names, ids[recur], parts), ANCHORS)])

    return match


def _first_places(docs: pa.Table) -> dict[tuple[int, bytes], int]:
    """Each different document that has an id, in order, with the number of its first place.

    All rows with one id are in one part, so any task that reads the part finds the same.
    """
    found, last, first = {}, None, 0
    for doc_id, packed in sorted({(i, z) for i, z in zip(docs.column("doc_id").to_pylist(), docs.column("packed").to_pylist()) if i is not None}):
        first = first + NEXT_TEXT if doc_id == last else 0
        found[doc_id, packed] = first
        last = doc_id
    return found


RUNS = pa.schema(
    [("part", pa.int64()), ("shared", pa.binary()), ("lengths", pa.binary()), ("rests", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())]
)


def _sort_blocks(parts: _Parts):
    """Sorted runs of the blocks around recurring anchors of a group of documents.

    A block's key is the text from the anchor to the end of its last window, the text
    before the anchor from its first window on, and both lengths. Blocks of which an
    earlier document of the group has an equal one are removed at once; they are put out
    as byte ranges of documents, with negative part numbers.
    """

    def blocks(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        ids = _column(recurring, "ids", np.int64).view(np.uint64)
        known = np.unique(_mixed(_column(recurring, "names", np.uint64) ^ _mixed(ids)))
        least: dict[bytes, list] = {}
        gone = []
        for (doc_id, packed), place in _first_places(docs).items():
            text = zstandard.decompress(packed)
            hashes, starts, first, last = anchors(text)
            names = parts.name(hashes)
            own = _mixed(names ^ _mixed(np.array([doc_id], np.int64).view(np.uint64)))
            at = np.searchsorted(known, own)
            hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == own) if len(known) else []
            part = parts.of_anchor(names)
            for p, a, lo, hi in zip(part[hit].tolist(), starts[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                key = text[a : hi + WINDOW] + text[lo:a] + bytes((hi + WINDOW - a, a - lo))
                entry = least.setdefault(key, [p, doc_id])
                if entry[1] == doc_id:
                    entry.append(place + lo)
                else:
                    gone.append((doc_id, place + lo, place + hi + WINDOW))
        rows = []
        by_part: dict[int, list[bytes]] = {}
        for key, entry in least.items():
            by_part.setdefault(entry[0], []).append(key)
        for part, keys in by_part.items():
            keys = [k for key in sorted(keys) for k in [key] * (len(least[key]) - 2)]
            places = [x for key in dict.fromkeys(keys) for x in least[key][2:]]
            ids = np.array([least[key][1] for key in keys], np.int64)
            rows.append((part, *front_code(keys), *_packed(ids, np.array(places, np.int64)), b""))
        return pa.Table.from_batches([_rows(rows + _ranges(gone, parts), RUNS)])

    return blocks


def _ranges(gone: list[tuple[int, int, int]], parts: _Parts) -> list[tuple]:
    """Byte ranges ``(id, start, end)`` as rows of :data:`RUNS`, dealt by document."""
    if not gone:
        return []
    ids, starts, ends = np.array(gone, np.int64).T
    return [(-1 - part, b"", b"", b"", *_packed(ids[at], starts[at], ends[at])) for part, at in _by_part(parts.of_document(ids))]


def _earlier_windows(blocks: list[tuple[bytes, int, list[tuple[int, int]]]]) -> Iterator[tuple[int, int, int]]:
    """Byte ranges in blocks of one anchor that stand in an earlier document.

    ``blocks`` are distinct keys in order, each with the length of the prefix it shares with
    the one before, and the ``(id, start)`` of its places.
    """
    # For each length the number of the first block that shares a prefix of it with the present one.
    sharing = [0] * (WINDOW + 1)
    least: dict[tuple[int, bytes], int] = {}
    windows = []
    for number, (key, shared, places) in enumerate(blocks):
        behind, size = key[-2:]
        before, owner = key[behind:-2], min(places)[0]
        for id_, start in places:
            if id_ > owner:
                yield id_, start, start + size + behind
        if len(blocks) > 1:
            sharing[shared + 1 :] = [number] * (WINDOW - shared)
            # Windows that start ``size``, ``size - 1``, ... bytes before the anchor.
            own = [(sharing[WINDOW - size + i], before[i:]) for i in range(size + behind - WINDOW + 1)]
            for window in own:
                if least.setdefault(window, owner) > owner:
                    least[window] = owner
            windows.append((own, owner, places))
    for own, owner, places in windows:
        for i, window in enumerate(own):
            if least[window] < owner:
                yield from ((id_, start + i, start + i + WINDOW) for id_, start in places if id_ == owner)


def _merge_blocks(parts: _Parts):
    """Merges the runs of one part and returns the byte ranges that go.

    Negative parts hold ranges already, which pass through.
    """

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table
        columns = [table.column(c).to_pylist() for c in ("shared", "lengths", "rests", "ids", "starts")]
        places = [iter(zip(_unpacked(i, np.int64).tolist(), _unpacked(s, np.int64).tolist())) for i, s in zip(*columns[3:])]
        gone, group = [], []
        for key, shared, run in merge_runs([decode_run(*r) for r in zip(*columns[:3])]):
            if shared < ANCHOR:
                gone.extend(_earlier_windows(group))
                group = []
            if not group or group[-1][0] != key:
                group.append((key, min(shared, WINDOW), []))
            group[-1][2].append(next(places[run]))
        gone.extend(_earlier_windows(group))
        return pa.Table.from_batches([_rows(_ranges(gone, parts), RUNS)])

    return merge


REMAINING = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept_sha256 string"


def _cut(docs: pa.Table, ranges: pa.Table, keep_bytes: bool) -> pa.Table:
    ids, starts, ends = (_column(ranges, c, np.int64) for c in ("ids", "starts", "ends"))
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    first = _first_places(docs)
    rows = []
    for doc_id, packed in zip(docs.column("doc_id").to_pylist(), docs.column("packed").to_pylist()):
        text = zstandard.decompress(packed)
        a = b = place = 0
        if doc_id is not None:
            place = first[doc_id, packed]
            a, b = np.searchsorted(ids, doc_id), np.searchsorted(ids, doc_id, "right")
            a, b = a + np.searchsorted(starts[a:b], [place, place + NEXT_TEXT])
        from_, until = starts[a:b] - place, np.maximum.accumulate(np.minimum(ends[a:b] - place, len(text)))
        # A range that starts beyond all earlier ones opens a new run.
        new = np.flatnonzero(np.append(True, from_[1:] > until[:-1])) if b > a else np.zeros(0, np.int64)
        from_, until = from_[new].tolist(), until[np.append(new[1:], b - a) - 1].tolist() if b > a else []
        kept = b"".join(text[x:y] for x, y in zip([0, *until], [*from_, len(text)]))
        row = (doc_id, len(text), from_, until, hashlib.sha256(kept).hexdigest())
        rows.append((*row, kept) if keep_bytes else row)
    list_ = pa.list_(pa.int64())
    kinds = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", list_), ("ends", list_), ("kept_sha256", pa.string()), ("kept", pa.binary())]
    return pa.Table.from_batches([_rows(rows, pa.schema(kinds[: 5 + keep_bytes]))])


def remove_repeated_passages(docs: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """What is left of each document without passages that an earlier one has.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, starts, ends, kept_sha256``:
    the length of the text in UTF-8, the maximal ranges of bytes that go, and the SHA-256
    of the rest. ``keep_bytes`` adds the rest as ``kept``; it can end within a character.
    Strings are judged on the input. NULL counts as the empty text. A document without an
    id is left whole and no other is compared with it. Texts that share an id lose nothing to
    each other, and each loses its own ranges. Other columns are ignored.
    """
    (chars,) = docs.agg(F.sum(F.length("text").cast("long"))).first()
    parts = _Parts(max(1, ((chars or 0) // PART_CHARS).bit_length()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(3)
        for batch in slices(batches):
            ids = batch.column(0).to_pylist()
            packed = [compressor.compress(t.encode()) for t in batch.column(1).to_pylist()]
            # Documents without an id can go to any part, so they are spread by their texts.
            part = parts.of_document(np.array([zlib.crc32(z) if i is None else i for i, z in zip(ids, packed)], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(part), batch.column(0), pa.array(packed)], ["part", "doc_id", "packed"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Both cogroups below read this one exchange of the texts.
    packed = texts.mapInArrow(pack, "part long, doc_id long, packed binary").groupBy("part")
    found = texts.where("doc_id IS NOT NULL").mapInArrow(_gather_anchors(parts), _ddl(ANCHORS))
    recurring = found.groupBy("part", "found").applyInArrow(_match_anchors(parts), _ddl(ANCHORS))
    runs = packed.cogroup(recurring.groupBy("part")).applyInArrow(_sort_blocks(parts), _ddl(RUNS))
    ranges = runs.groupBy("part").applyInArrow(_merge_blocks(parts), _ddl(RUNS))
    ranges = ranges.select((-1 - F.col("part")).alias("part"), "ids", "starts", "ends")
    schema = REMAINING + (", kept binary" if keep_bytes else "")
    return packed.cogroup(ranges.groupBy("part")).applyInArrow(lambda left, right: _cut(left, right, keep_bytes), schema)


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)
