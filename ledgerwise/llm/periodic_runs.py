"""Periodic runs: stretches of text that say the same few words over and over.

A run is a stretch of consecutive words in which words one period apart are equal,
at least three periods and 24 words long.  Most words of ordinary text can be ruled
out by counting: a run repeats each of its words three times or more, so a word that
is rarer than that within its segment lies in no run of the segment and splits it.
The pieces have counts of their own, so they are split again until nothing changes.
Only the segments that remain are scanned for equal words at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerwise.llm.text_arrays import prefix_hash, slices, span_hash, utf8, words

LEAST_WORDS = 24
LEAST_PERIODS = 3

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_segments(word: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that can hold a run, in ascending order.

    ``word`` numbers the words; ``segment`` (ascending) the stretches to begin with.
    """
    at = np.arange(len(word))
    kinds = int(word.max()) + 1 if len(word) else 1
    starts, ends = [], []
    while len(at):
        _, kind, copies = np.unique(segment * kinds + word[at], return_inverse=True, return_counts=True)
        frequent = copies[kind] >= LEAST_PERIODS
        whole = np.bincount(segment, ~frequent) == 0
        kept, old = at[frequent], segment[frequent]
        if not len(kept):
            break
        edge = np.flatnonzero((np.diff(kept) != 1) | (np.diff(old) != 0)) + 1
        first, stop = np.append(0, edge), np.append(edge, len(kept))
        long = stop - first >= LEAST_WORDS
        done = long & whole[old[first]]
        starts.append(kept[first[done]])
        ends.append(kept[stop[done] - 1] + 1)
        again = long & ~done
        sizes = np.where(again, stop - first, 0)
        at = kept[np.repeat(again, stop - first)]
        segment = np.repeat(np.arange(len(sizes)), sizes)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(start)
    return start[order], end[order]


def _longest(equal, limit: np.ndarray) -> np.ndarray:
    """For each pair the greatest length up to ``limit`` at which ``equal`` still holds."""
    low, high = np.zeros(len(limit), np.int64), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = equal(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low


def lag_scan(running: np.ndarray, begin: int, end: int) -> np.ndarray:
    """All runs within words [begin, end) as rows (start, length, period).

    ``running`` is the running hash of the words.  At a run's period q, equal words go
    on for so long that they fill one of the blocks of ``size`` words into which the
    segment is cut for that lag, so comparing block hashes finds every run.  Blocks
    inside a run of a smaller period only repeat it.
    """
    found = np.zeros((0, 3), np.int64)
    low = 1
    while low <= (end - begin) // LEAST_PERIODS:
        lags = np.arange(low, min(2 * low, (end - begin) // LEAST_PERIODS + 1))
        low *= 2
        sizes = np.maximum((LEAST_WORDS - lags) // 2, lags)
        blocks = np.maximum((end - begin - lags) // sizes, 0)
        lag, size = np.repeat(lags, blocks), np.repeat(sizes, blocks)
        at = begin + (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * size
        hit = span_hash(running, at, at + size) == span_hash(running, at + lag, at + lag + size)
        if len(found):
            order = np.argsort(found[:, 0])
            reach = np.append(0, np.maximum.accumulate(found[order, 0] + found[order, 1]))
            hit &= reach[np.searchsorted(found[order, 0], at, side="right")] < at + size + lag
        at, lag = at[hit], lag[hit]
        if not len(at):
            continue
        after = _longest(lambda n: span_hash(running, at, at + n) == span_hash(running, at + lag, at + lag + n), end - lag - at)
        before = _longest(lambda n: span_hash(running, at - n, at) == span_hash(running, at + lag - n, at + lag), at - begin)
        runs = np.stack([at - before, before + after + lag, lag], axis=1)
        long = runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * lag)
        found = np.concatenate([found, np.unique(runs[long], axis=0)])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(data: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, kept: np.ndarray, n_docs: int) -> pa.Array:
    """The kept words of every document, joined by one space."""
    start, end, doc = start[kept], end[kept], doc[kept]
    sizes = end - start + 1
    sizes[np.flatnonzero(np.append(np.diff(doc) != 0, True))[:len(doc)]] -= 1  # no space after a document's last word
    before = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) + np.repeat(start - before, sizes)
    text = np.append(data, np.uint8(32))[source]
    text[(before + end - start)[sizes > end - start]] = 32
    offsets = np.append(0, np.cumsum(np.bincount(doc, sizes, minlength=n_docs).astype(np.int64)))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n_docs, [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, offsets = utf8(part["text"])
            start, end, doc = words(data, offsets)
            hashes = span_hash(prefix_hash(data), start, end)
            number = np.unique(hashes, return_inverse=True)[1]
            running = prefix_hash(hashes)
            runs = [lag_scan(running, *segment) for segment in zip(*split_segments(number, doc))]
            runs = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            change = np.zeros(len(doc) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            owner = doc[runs[:, 0]]
            first = np.searchsorted(doc, owner)
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=part.num_rows))).astype(np.int32)
            values = pa.StructArray.from_arrays([runs[:, 0] - first, runs[:, 1], runs[:, 2]], ["start", "length", "period"])
            yield pa.record_batch([
                part["document"], pa.ListArray.from_arrays(pa.array(ends), values).cast(_ARROW_RUNS),
                _collapse(data, start, end, doc, kept, part.num_rows).cast(pa.large_string()).cast(pa.string()),
            ], ["document", "runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """``document, runs, collapsed``: one row per row of ``docs`` (text and any other columns).

    ``document`` holds the row as it came.  ``runs`` lists every run (start: number of
    its first word, length and period in words) by start and period; runs may overlap.
    ``collapsed`` is the text with one period left of every run, its words joined by
    single spaces.  A null text has no words, thus no runs and an empty ``collapsed``.
    Rows are judged alone, so repeated rows get equal results; a very long text is
    handled whole, with memory of about a hundred bytes per byte of text.
    """
    schema = StructType([
        StructField("document", docs.schema), StructField("runs", RUNS), StructField("collapsed", StringType())])
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("document")
    return docs.select(row, F.col("text")).mapInArrow(_find_runs, schema)


def strongest_run(runs) -> F.Column:
    """Of an array of runs the one with the most periods, exactly compared; the first of equals, null without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
