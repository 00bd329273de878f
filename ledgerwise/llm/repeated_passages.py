"""Removal of passages that an earlier document already has, by suffix order.

Every 50-byte string that also starts in a document with a smaller doc_id is
removed from the later one, wherever it stands.  Comparing all suffixes of a
corpus in one place is impossible, so the work is dealt out by content:

1. Documents whose whole text an earlier one has are found by their digest and
   take no further part.  In every 50-byte window of the others, the 20-byte
   string with the smallest hash is the window's anchor.  Equal windows have equal
   anchors, and neighbouring windows mostly share one, so a document has few.
2. Anchors that occur in one document only cannot belong to a repeated window.
   The hashes of the others return to their documents.
3. The surroundings of those anchors, wide enough for all windows around them,
   meet by anchor.  There the suffixes are sorted.  The longest previous factor of
   a suffix is what it shares with the nearest suffix of a smaller document before
   or after it in this order; where it reaches 50 bytes, the window is a repeat.
   An anchor with too many surroundings to sort together sends each of its
   windows instead, and equal windows meet.
4. The matched spans return to their documents and are cut out.

Documents are handled in blocks of bounded size, and copies within a block are
folded before anything is sent, so the inside of a passage in very many documents
costs a row for each block, not for each document.  Where it ends, every document
goes on differently; such windows have keys of their own and spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text_arrays import mix, powers, prefix_hash, slices, span_hash, utf8
from ledgerwise.session import checkpoint_root

LENGTH = 50
ANCHOR = 20
BLOCK_BYTES = 4 << 20  # text in a block of documents
PARTITION_BLOCKS = 4
SORTED_ROWS = 1 << 14  # surroundings whose suffixes are sorted together; an anchor with more sends windows
_COMPARED = 1 << 14  # windows compared byte by byte at once
_HASH_BITS = np.uint64(24)  # anchors are told apart by the upper 40 bits
_END = 0xFF  # no UTF-8 text has this byte
_NO_DOC = np.iinfo(np.int64).max  # stands for a null doc_id, which no span has


def _ended(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with an end mark after each, and where each text starts and ends."""
    data, offsets = utf8(column)
    n = len(column)
    out = np.full(len(data) + n, _END, np.uint8)
    starts = offsets[:-1] + np.arange(n)
    ends = offsets[1:] + np.arange(n)
    keep = np.ones(len(out), bool)
    keep[ends] = False
    out[keep] = data
    return out, starts, ends


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of ``data`` without an end mark."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    running = prefix_hash(data)
    hashes = mix((running[ANCHOR:] - running[:-ANCHOR]) * powers(len(running))[1][:len(running) - ANCHOR])
    order = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    width = LENGTH - ANCHOR + 1
    least = _sliding(order, width, np.minimum)[:n]
    for end in np.flatnonzero(data == _END):
        least[max(0, end - LENGTH + 1):end + 1] = 0
    padded = np.zeros(n + 2 * (width - 1), np.uint32)
    padded[width - 1:width - 1 + n] = least
    at = np.flatnonzero(_sliding(padded, width, np.maximum) == order[:n + width - 1])
    return at, (hashes[at] >> _HASH_BITS).astype(np.int64)


def _new_texts(block: pa.Table, copies: pa.ChunkedArray) -> Iterator[pa.Table]:
    """Slices of a block without the rows whose doc_id is null or among ``copies``."""
    known = pc.and_(pc.is_valid(block["doc_id"]), pc.invert(pc.is_in(block["doc_id"], value_set=copies.drop_null())))
    yield from slices(block.filter(known).combine_chunks())


def _block_anchors(block: pa.Table, copies: pa.Table) -> pa.Table:
    """Distinct anchors of a block of documents and how often each occurs: negative if in one document only."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for part in _new_texts(block, copies["doc_id"]) if block.num_rows else ():
        data, starts, _ = _ended(part["text"].combine_chunks())
        at, anchor = anchors(data)
        ids = part["doc_id"].to_numpy()
        found.append((anchor, ids[np.searchsorted(starts, at, side="right") - 1] if len(at) else at))
    anchor, doc = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(anchor, kind="stable")
    anchor, doc = anchor[order], doc[order]
    at = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
    several = np.maximum.reduceat(doc, at) > np.minimum.reduceat(doc, at) if len(at) else np.zeros(0, bool)
    number = np.full(len(at), block["block"][0].as_py() if len(at) else 0, np.int64)
    times = np.diff(np.append(at, len(anchor)))
    return pa.table({"anchor": anchor[at], "block": number, "times": np.where(several, times, -times)})


def _shared_anchors(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Of all rows of some anchors, those whose anchor is in several documents, and whether it occurs over ``limit`` times."""
    rows = list(batches)
    if not sum(b.num_rows for b in rows):
        return
    anchor, block, times = (np.concatenate([b[name].to_numpy() for b in rows]) for name in ("anchor", "block", "times"))
    del rows
    order = np.argsort(anchor)
    anchor, times = anchor[order], times[order]
    equal = anchor[1:] == anchor[:-1]
    shared = (times > 0) | np.append(False, equal) | np.append(equal, False)
    at = np.flatnonzero(np.append(True, ~equal))
    often = np.repeat(np.add.reduceat(np.abs(times), at) > limit, np.diff(np.append(at, len(anchor))))
    yield pa.record_batch([pa.array(x[shared]) for x in (anchor, block[order], often)], ["anchor", "block", "often"])


_SIDE = LENGTH - ANCHOR  # a surrounding: so many bytes, the anchor, so many bytes
_WIDTH = LENGTH + _SIDE
_SURROUNDINGS = "key bigint, doc_id bigint, starts binary, around binary"


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _packed(starts: np.ndarray, first: np.ndarray) -> pa.Array:
    """Lists of positions, each beginning at an index in ``first``, as 4-byte steps (even runs compress well)."""
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    ends = np.append(first, len(starts)).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(steps.astype(np.int32))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All positions of packed lists, and the index at which each list begins (one more than lists)."""
    data, offsets = utf8(column)
    steps, first = data.copy().view(np.int32).astype(np.int64), offsets // 4
    total = np.append(0, np.cumsum(steps))
    return total[1:] - np.repeat(total[first[:-1]], np.diff(first)), first


def _full_spans(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each surrounding that lies in its document."""
    inside = around != _END
    return inside.argmax(axis=1), around.shape[1] - inside[:, ::-1].argmax(axis=1)


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans as maximal runs: those that overlap or touch become one."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    group = np.append(0, np.cumsum(doc[1:] != doc[:-1]))
    far = group * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + far)
    new = np.append(True, (start + far)[1:] > reach[:-1])
    at = np.flatnonzero(new)
    return doc[at], start[at], np.maximum.reduceat(end, at)


def _windows(data: np.ndarray, at: np.ndarray, anchor: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Starts of the windows of the ``chosen`` ones among all anchors of ``data``."""
    order = anchor >> 8
    low, high = at - _SIDE, at.copy()
    low[1:] = np.where(order[:-1] < order[1:], np.maximum(low[1:], at[:-1] + 1), low[1:])
    high[:-1] = np.where(order[1:] < order[:-1], np.minimum(high[:-1], at[1:] - _SIDE - 1), high[:-1])
    chosen = chosen & (low <= high)
    change = np.bincount(np.maximum(low[chosen], 0), minlength=len(data) + 1)
    change -= np.bincount(high[chosen] + 1, minlength=len(data) + 1)
    begin = np.flatnonzero(np.cumsum(change)[:len(data) - LENGTH + 1])
    ended = np.append(0, np.cumsum(data == _END))
    return begin[ended[begin] == ended[begin + LENGTH]]


def _surroundings(block: pa.Table, shared: pa.Table) -> pa.Table:
    """Surroundings of the shared anchors of a block, or single windows where an
    anchor occurs too often; of equal ones the first document's.

    A row has every place at which its document has these bytes (``starts``).  The
    copies in later documents of the block are repeats for certain: they leave as
    spans (a null ``around``, start and end in ``starts``).
    """
    told = shared.filter(pc.is_valid(shared["anchor"])).sort_by("anchor")
    known, often = told["anchor"].to_numpy(), told["often"].to_numpy().astype(bool)
    kept, single = [], []
    for part in _new_texts(block, shared["doc_id"]) if len(known) and block.num_rows else ():
        data, starts, ends = _ended(part["text"].combine_chunks())
        ids = part["doc_id"].to_numpy()
        at, anchor = anchors(data)
        place = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
        hit = known[place] == anchor
        hot = hit & often[place]
        if hot.any():
            begin = _windows(data, at, anchor, hot)
            doc = np.searchsorted(starts, begin, side="right") - 1
            key = span_hash(prefix_hash(data), begin, begin + LENGTH).view(np.int64)
            around = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begin]
            single.append((key, ids[doc], begin - starts[doc], around))
        at, anchor = at[hit & ~hot], anchor[hit & ~hot]
        if not len(at):
            continue
        doc = np.searchsorted(starts, at, side="right") - 1
        index = (at - _SIDE)[:, None] + np.arange(_WIDTH)
        inside = (index >= starts[doc][:, None]) & (index < ends[doc][:, None])
        around = np.where(inside, data[np.clip(index, 0, len(data) - 1)], np.uint8(_END))
        kept.append((anchor, ids[doc], at - _SIDE - starts[doc], around))
    tables = [pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("starts", pa.binary()), ("around", pa.binary())]).empty_table()]
    for found in (kept, single):
        if found:
            rows, spans = _folded(*(np.concatenate(x) for x in zip(*found)))
            doc, start, end = _merged(*spans)
            ends = _packed(np.stack((start, end), axis=1).ravel(), np.arange(len(doc)) * 2)
            tables += [rows, pa.table([doc, doc, ends, pa.nulls(len(doc), pa.binary())], rows.column_names)]
    return pa.concat_tables(tables)


def _folded(key, doc, start, around):
    """Of equal bytes only the first document's, with all their places there; and the later documents' as spans."""
    lead = _leads(doc, around)
    later = np.flatnonzero(doc > doc[lead])
    low, high = _full_spans(around[later])
    own = np.flatnonzero(doc == doc[lead])
    own = own[np.argsort(lead[own], kind="stable")]
    first = np.flatnonzero(np.diff(lead[own], prepend=-1))
    keep = lead[own[first]]
    rows = pa.table({"key": key[keep], "doc_id": doc[keep], "starts": _packed(start[own], first), "around": _binary(around[keep])})
    return rows, (doc[later], start[later] + low, start[later] + high)


def _leads(doc: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For every row, a row of the smallest document with the same bytes."""
    n, width = around.shape
    rows = np.zeros((n, -(-width // 8) * 8), np.uint8)
    rows[:, :width] = around
    parts = rows.view(np.uint64)
    code = np.zeros(n, np.uint64)
    for i in range(parts.shape[1]):
        code = mix(code ^ parts[:, i])
    order = np.lexsort((doc, code))
    code = code[order]
    new = np.append(True, code[1:] != code[:-1])[:n]
    first = order[np.maximum.accumulate(np.where(new, np.arange(n), 0))]
    same = (around[order] == around[first]).all(axis=1)  # beyond the code
    lead = np.empty(n, np.int64)
    lead[order] = np.where(same, first, order)
    return lead


def _ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes by their first ``LENGTH`` bytes, by prefix doubling."""
    n = len(data) - LENGTH + 1
    padded = np.append(data, np.zeros(8, np.uint8))
    rank = np.zeros(len(data), np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | padded[i:len(data) + i]
    depth = 8
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        if depth == LENGTH:
            return rank[:n]
        step = min(depth, LENGTH - depth)
        rank = (rank[:-step] << np.uint64(32)) | rank[step:]
        depth += step


def _previous_smaller(doc: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """What each suffix shares with the nearest one before it that has a smaller document.

    ``common`` is what each suffix shares with the one before it.  All suffixes
    jump at once over those already passed by the one they have reached; what is
    shared can only shrink, so below ``least`` a search ends with 0.
    """
    to, common = np.arange(-1, len(doc) - 1), common.copy()
    going = np.arange(len(doc))
    while len(going):
        ended = (to[going] < 0) | (common[going] < least)
        common[going[ended]], to[going[ended]] = 0, -1
        going = going[~ended]
        going = going[doc[to[going]] >= doc[going]]
        reached = to[going]
        common[going] = np.minimum(common[going], common[reached])
        to[going] = to[reached]
    return common


def longest_previous_factors(doc: np.ndarray, common: np.ndarray, least: int = 1) -> np.ndarray:
    """For suffixes in order: the longest start that one of a smaller document has, too; 0 if below ``least``."""
    back = np.append(0, common[:0:-1])  # what each shares with the next, in reverse order
    return np.maximum(_previous_smaller(doc, common, least), _previous_smaller(doc[::-1], back, least)[::-1])


def _common_starts(data: np.ndarray, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many bytes each of the sorted windows at ``at`` shares with the one before it."""
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    common = np.full(len(at), LENGTH, np.int32)
    common[0] = 0
    differ = np.flatnonzero(rank[1:] != rank[:-1]) + 1
    for i in range(0, len(differ), _COMPARED):
        part = differ[i:i + _COMPARED]
        common[part] = (windows[at[part]] != windows[at[part - 1]]).argmax(axis=1)
    return common


def _earlier_matches(doc: np.ndarray, around: np.ndarray):
    """Row, start and end of the windows that a smaller document of the same lot has, by longest previous factors."""
    data = np.append(around.ravel(), np.full(_SIDE + ANCHOR, _END, np.uint8))
    at = (np.arange(len(doc))[:, None] * _WIDTH + np.arange(_SIDE + 1)).ravel()
    marked = np.append(0, np.cumsum(data == _END))
    at = at[marked[at + LENGTH] == marked[at]]
    if not len(at):
        return at, at, at
    rank = _ranks(data)[at]
    order = np.argsort(rank)
    at = at[order]
    common = _common_starts(data, at, rank[order])
    repeat = at[longest_previous_factors(doc[at // _WIDTH], common, LENGTH) >= LENGTH]
    return _merged(repeat // _WIDTH, repeat % _WIDTH, repeat % _WIDTH + LENGTH)


def _everywhere(row, low, high, doc, starts, first):
    """Spans within some rows' bytes as spans of the documents, at each place that has these bytes."""
    n = first[row + 1] - first[row]
    at = np.arange(n.sum()) + np.repeat(first[row] - np.cumsum(n) + n, n)
    return np.repeat(doc[row], n), starts[at] + np.repeat(low, n), starts[at] + np.repeat(high, n)


def _repeats(rows: list[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Repeated spans from all surroundings of some anchors, or from all copies of some windows."""
    key, doc = (np.concatenate([b[c].to_numpy() for b in rows]) for c in ("key", "doc_id"))
    around = np.concatenate([utf8(b["around"])[0].reshape(-1, width) for b in rows])
    places = _unpacked(pa.chunked_array([b["starts"] for b in rows]).cast(pa.large_binary()).combine_chunks())
    rows.clear()
    if not len(key):
        return
    lead = _leads(doc, around)
    later = np.flatnonzero(doc > doc[lead])
    yield _everywhere(later, *_full_spans(around[later]), doc, *places)
    if width == LENGTH:
        return
    order = np.flatnonzero(doc == doc[lead])
    order = order[np.argsort(key[order], kind="stable")]
    anchor = key[order]
    equal = anchor[1:] == anchor[:-1]
    several = np.append(False, equal) | np.append(equal, False)  # a single one is new text
    order, anchor = order[several], anchor[several]
    begin = 0
    while begin < len(order):
        end = min(begin + SORTED_ROWS, len(order))
        end = int(np.searchsorted(anchor, anchor[end - 1], side="right"))
        lot = order[begin:end]
        row, low, high = _earlier_matches(doc[lot], around[lot])
        yield _everywhere(lot[row], low, high, doc, *places)
        begin = end


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans from all rows of some keys."""
    surroundings, windows, out = [], [], []
    for batch in batches:
        size = pc.binary_length(batch["around"])
        spans = batch.filter(pc.is_null(size))
        ends = _unpacked(spans["starts"])[0]
        out.append((spans["doc_id"].to_numpy(), ends[::2], ends[1::2]))
        surroundings.append(batch.filter(pc.equal(size, _WIDTH)))
        windows.append(batch.filter(pc.equal(size, LENGTH)))
    if not out:
        return
    out += [*_repeats(surroundings, _WIDTH), *_repeats(windows, LENGTH)]
    doc, start, end = _merged(*(np.concatenate(x) for x in zip(*out)))
    yield pa.record_batch([pa.array(x) for x in (doc, start, end)], ["doc_id", "start", "end"])


_MEASURES = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _cut(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Documents of a block without their repeated spans."""
    doc, start, end = _merged(*(spans[c].to_numpy() for c in ("doc_id", "start", "end")))
    ids = pc.fill_null(block["doc_id"], _NO_DOC).to_numpy()
    first, last = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
    texts, measures = [], []
    for text, i, j in zip(pc.fill_null(block["text"].cast(pa.binary()), b""), first, last):
        raw, at, kept = memoryview(text.as_buffer()), 0, []
        for low, high in zip(start[i:j].tolist(), end[i:j].tolist()):
            kept.append(raw[at:low])
            at = high
        kept = b"".join([*kept, raw[at:]])
        measures.append((len(raw), len(raw) - len(kept), j - i, hashlib.sha256(kept).hexdigest()))
        texts.append(kept.decode(errors="ignore"))
    names = [x.split()[0] for x in _MEASURES.split(", ")]
    rows = pa.table(dict(zip(names, map(list, zip(*measures)))))
    other = block["other"].combine_chunks()
    return pa.table({"text": pa.array(texts, pa.string()), "other": other, **{c: rows[c] for c in names}})


def _whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes`` of documents of 50 bytes or more whose text a smaller doc_id has."""
    texts = docs.where((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.md5("text").alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return texts.join(first, "digest").where("doc_id > first").select("doc_id", "n_bytes").distinct()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut out of every document each byte covered by a 50-byte string that also
    starts in a document with a smaller doc_id; matches are judged on the input.

    Returns ``document`` (the row of ``docs`` with what is left of ``text``),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` (of the bytes left).  A character that a cut splits is
    missing from ``text`` but counts in the hash.  A null text is empty.  Rows
    with a null doc_id are left whole and match nothing; rows that repeat a
    doc_id count as copies of one document.
    """
    checkpoint_root(docs.sparkSession)
    limit = SORTED_ROWS
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    parts = max(1, -(-blocks // PARTITION_BLOCKS))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    other = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("other")
    dealt = docs.select("doc_id", "text", other, block).repartition(parts, "block")
    by_block = dealt.groupBy("block")
    copies = _whole_copies(docs).select("doc_id", "n_bytes", block).checkpoint()
    shared = (
        by_block.cogroup(copies.groupBy("block")).applyInArrow(_block_anchors, "anchor bigint, block bigint, times bigint")
        .repartition(parts, "anchor").mapInArrow(lambda rows: _shared_anchors(rows, limit), "anchor bigint, block bigint, often boolean")
    )
    told = shared.unionByName(copies.select("doc_id", "block"), allowMissingColumns=True)
    spans = (
        by_block.cogroup(told.groupBy("block")).applyInArrow(_surroundings, _SURROUNDINGS)
        .repartition(parts, "key").mapInArrow(_match, "doc_id bigint, start bigint, end bigint")
        .union(copies.select("doc_id", F.lit(0).cast("bigint"), "n_bytes")).select("*", block)
    )
    schema = f"text string, other {dealt.schema['other'].dataType.simpleString()}, {_MEASURES}"
    cut = by_block.cogroup(spans.groupBy("block")).applyInArrow(_cut, schema)
    document = F.struct(*[F.col("text") if c == "text" else F.col("other").getField(c).alias(c) for c in docs.columns])
    return cut.select(document.alias("document"), *[x.split()[0] for x in _MEASURES.split(", ")])
