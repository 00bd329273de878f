"""Packing of tokenised documents into sequences of fixed length.

Documents become token ids on the executors.  Their pieces are dealt evenly to
lots of bounded size, and each lot is packed by itself: best fit by falling
length, then a local search that exchanges one piece for another, two for one,
or moves one between bins with room, always raising the sum of squared fills, so
that full bins get fuller and the emptiest ones dissolve.  A lot holds tens of
thousands of pieces, so dealing them out costs less than one sequence a lot.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text_arrays import slices
from ledgerwise.session import checkpoint_root

SEQUENCE_TOKENS = 1024
END_ID = 2  # closes every document
LOT_PIECES = 40_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
_CACHED_WORDS = 250_000


class _WordIds(dict):
    """Token ids, as bytes, of words that follow a space.

    Byte-level BPE never joins text across a space that follows a visible
    character, so a text's ids are its words' ids one after the other.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoder = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks,
                                         special_tokens={"<|endoftext|>": len(ranks)})

    def encode(self, text: str) -> bytes:
        return np.array(self.encoder.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self.encode(" " + word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(pair in text for pair in _WHITE):
            return self.encode(text)
        first, *rest = text.split(" ")
        if rest and not rest[-1]:
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE vocabulary used by default, in the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_lengths(n: int) -> list[int]:
    """Lengths of the pieces of a document of ``n`` ids: whole sequences after a shorter first piece."""
    first = n % SEQUENCE_TOKENS
    return [first] * bool(first) + [SEQUENCE_TOKENS] * (n // SEQUENCE_TOKENS)


def token_pieces(docs: DataFrame, ranks: str | None = None, with_ids: bool = True) -> DataFrame:
    """Every document (doc_id, text) as pieces of at most 1024 token ids.

    A null text is empty; every document ends with id 2, so each has a piece.
    Columns: ``doc_id, piece, start, length, ids_crc32`` (of the little-endian
    32-bit ids) and, unless left out, ``ids``.
    """
    path = ranks or ranks_file()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _word_ids(path), np.array([END_ID], "<u4").tobytes()
        for batch in (part for whole in batches for part in slices(whole)):
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                raw = memoryview(encoder.ids(text.as_py() or "") + end)
                at = 0
                for k, n in enumerate(piece_lengths(len(raw) // 4)):
                    part = raw[4 * at:4 * (at + n)]
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(n)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
                    at += n
            columns = {"doc_id": batch["doc_id"].take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[item]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, len(bins)
            bins.append([])
        bins[into].append(item)
        with_room[room - n].append(into)
        rooms |= 1 << (room - n)
    return bins


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Raise the sum of squared fills by exchanges between bins with room; drop bins that empty.

    A bin takes one or two items from a bin that is no fuller, and gives one of
    its own items or none for them.  Items of one length are alike, so a bin
    offers every length and pair of lengths that it holds once.  These are few
    however many items it has: 1024 tokens hold at most 44 different lengths.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    home = {i: b for b, items in enumerate(bins) if fill[b] < capacity for i in items}
    offers: list[list[tuple[int, ...]]] = [[] for _ in range(capacity + 1)]

    def offer(b: int) -> None:
        alike: dict[int, list[int]] = {}
        for i in bins[b]:
            alike.setdefault(lengths[i], []).append(i)
        units = [(items[0],) for items in alike.values()]
        units += [(items[0], items[1]) for items in alike.values() if len(items) > 1]
        units += [(i, j) for (i, *_), (j, *_) in combinations(alike.values(), 2)]
        for unit in units:
            offers[sum(lengths[i] for i in unit)].append(unit)

    def taken(b: int) -> tuple[tuple[int, ...], int | None] | None:
        """The exchange that fills ``b`` most."""
        room, best, gain = capacity - fill[b], None, 0
        for given in {0: None} | {lengths[i]: i for i in bins[b]}:
            for size in range(given + room, given + gain, -1):
                units = offers[size]
                for n in range(len(units) - 1, -1, -1):
                    unit = units[n]
                    source = home.get(unit[0])
                    if source is None or any(home.get(i) != source for i in unit):
                        del units[n]  # it has moved since
                    elif source != b and fill[source] <= fill[b]:
                        best, gain = (unit, given), size - given
                        break
                if gain == size - given:
                    break
            if gain == room:
                break
        if best is None:
            return None
        return best[0], next((i for i in bins[b] if lengths[i] == best[1]), None) if best[1] else None

    open_bins = {home[i] for i in home}
    for b in open_bins:
        offer(b)
    changed = True
    while changed:
        changed = False
        for b in sorted(open_bins, key=fill.__getitem__, reverse=True):
            while b in open_bins and bins[b] and (exchange := taken(b)):
                unit, given = exchange
                source = home[unit[0]]
                for i in unit:
                    bins[source].remove(i)
                    bins[b].append(i)
                    home[i] = b
                if given is not None:
                    bins[b].remove(given)
                    bins[source].append(given)
                    home[given] = source
                for x in (b, source):
                    fill[x] = sum(lengths[i] for i in bins[x])
                    if fill[x] == capacity or not bins[x]:
                        open_bins.discard(x)
                        for i in bins[x]:
                            del home[i]
                    else:
                        offer(x)
                changed = True
    return [b for b in bins if b]


def _pack_lot(lot: pa.Table) -> pa.Table:
    lengths = lot["length"].to_pylist()
    number = lot["lot"][0].as_py()
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for k, items in enumerate(local_search(best_fit(lengths, SEQUENCE_TOKENS), lengths, SEQUENCE_TOKENS)):
        at = 0
        for i in items:
            sequence[i], offset[i] = (number << 32) + k, at
            at += lengths[i]
    return lot.drop_columns(["lot"]).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column(
        "offset", pa.array(offset, pa.int64()))


def pack(pieces: DataFrame, lot_pieces: int = LOT_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most 1024 ids.

    Only the pieces' lengths matter; all columns stay.  Places in a sequence are
    gapless from 0.  The pieces are written to the checkpoint folder first, so a
    lost executor never tokenises again and the number of lots follows from an
    exact count.  ``lot_pieces`` bounds what one task holds: pieces with ids need
    smaller lots than bare lengths.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    lots = max(1, -(-pieces.count() // lot_pieces))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
    return dealt.groupBy("lot").applyInArrow(_pack_lot, f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences from packed pieces with ids: ``sequence_id, ids, doc_ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
