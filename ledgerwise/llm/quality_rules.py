"""Quality rules as a cascade that stops at the first rule a text breaks.

Counts that every text gets (words, symbols, repeated lines and passages) come
from whole-array operations.  The other rules run one after the other, in the
order of texts rejected per second of work, as a sample of the corpus shows it.
The order changes the cost only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text_arrays import mix, prefix_hash, slices, span_hash, utf8, words

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_TEXTS = 1_000  # expected number of texts that set the order of the rules


class Text(NamedTuple):
    text: str
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int


def _odd_word_length(t: Text) -> bool:
    return not 2.5 <= t.word_chars / t.n_words <= 15


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _many_symbols(t: Text) -> bool:
    return t.n_symbols > 0.2 * t.n_words


def _repeated_lines(t: Text) -> bool:
    return t.n_dup_lines > 0.3 * (t.text.count("\n") + 1)


def _shouting(t: Text) -> bool:
    return sum(map(str.isupper, WORD.findall(t.text))) > 0.5 * t.n_words


def _few_letters(t: Text) -> bool:
    return sum(map(str.isalpha, t.text)) < 0.6 * t.word_chars


def _one_word_rules(t: Text) -> bool:
    return Counter(WORD.findall(t.text.lower())).most_common(1)[0][1] > 0.3 * t.n_words


# Each tells whether it rejects a text; only texts with words get here.
RULES: dict[str, Callable[[Text], bool]] = {
    "word_length": _odd_word_length,
    "symbols": _many_symbols,
    "repeated_lines": _repeated_lines,
    "capitals": _shouting,
    "letters": _few_letters,
    "one_word": _one_word_rules,
}

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether its document has an equal one, and whether an earlier equal one."""
    order = np.argsort(mix(hashes + mix(doc.astype(np.uint64))), kind="stable")
    doc, hashes = doc[order], hashes[order]
    equal = (doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1])
    again, earlier = np.zeros((2, len(order)), bool)
    earlier[order] = np.append(False, equal) if len(order) else equal
    again[order] = earlier[order] | (np.append(equal, False) if len(order) else equal)
    return again, earlier


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of every text; see ``judge_quality``."""
    data, offsets = utf8(column)
    n = len(column)
    start, end, doc = words(data, offsets)
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    running = prefix_hash(data)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, start, 1)
    np.add.at(inside, end, -1)
    inside = np.cumsum(inside[:-1]) > 0

    hashes = span_hash(running, start, end)
    windows = max(0, len(hashes) - WINDOW_WORDS + 1)
    rolled = np.zeros(windows, np.uint64)
    for i in range(WINDOW_WORDS):
        rolled += mix(hashes[i:i + windows] + np.uint64(i))
    whole = np.flatnonzero(doc[:windows] == doc[len(doc) - windows:]) if windows else np.zeros(0, np.int64)
    again = whole[_repeats(doc[whole], rolled[whole])[0]]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW_WORDS, -1)
    covered = np.cumsum(covered[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    stops = np.minimum(np.append(starts[1:], len(data)), len(data))
    bare = stops - (data[stops - 1] == 10) if len(stops) else stops
    with_word = np.add.reduceat(inside, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    line_doc = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.flatnonzero(with_word)
    repeated = _repeats(line_doc[lines], span_hash(running, starts[lines], bare[lines]))[1]
    return {
        "n_words": np.bincount(doc, minlength=n),
        "word_chars": total(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": total(_IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_doc[lines[repeated]], minlength=n),
        "n_repeat_words": np.bincount(doc[covered], minlength=n),
    }


def _texts(part: pa.RecordBatch, counts: dict[str, np.ndarray], chosen: np.ndarray) -> Iterator[Text]:
    for i in np.flatnonzero(chosen).tolist():
        yield Text(part["text"][i].as_py(), *(int(counts[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")))


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def _timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            counts = measures(part["text"])
            texts = list(_texts(part, counts, ~_base_failed(counts)))
            rejected, seconds = [], []
            for rule in RULES.values():
                began = time.perf_counter()
                rejected.append(sum(map(rule, texts)))
                seconds.append(time.perf_counter() - began)
            yield pa.record_batch([pa.array(list(RULES)), pa.array(rejected), pa.array(seconds)], ["rule", "rejected", "seconds"])


def rule_order(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> list[str]:
    """The rules by texts rejected per second of work on about ``sample`` texts, best first."""
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.select("text").sample(share, seed=1)
    cost = chosen.mapInArrow(_timed, "rule string, rejected bigint, seconds double").groupBy("rule").agg(
        (F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("gain")).collect()
    gains = {r["rule"]: r["gain"] for r in cost}
    return sorted(RULES, key=lambda r: -gains.get(r, 0.0))


def judge_quality(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space.  ``word_chars``: characters in
    words; ``n_symbols``: signs of ``#*$%&|<>``; ``n_dup_lines``: lines with a
    word that equal an earlier line; ``n_repeat_words``: words in eight-word
    windows that the text has twice or more.  ``base_failed``: fewer than 20
    words, or more than 30 % repeated ones.  ``kept``: neither that nor rejected
    by a rule.  A null or empty text has no words and fails.
    """
    rules = [RULES[r] for r in (order or rule_order(docs))]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = measures(part["text"])
                failed = _base_failed(counts)
                kept = ~failed
                kept[kept] = [not any(rule(t) for rule in rules) for t in _texts(part, counts, kept)]
                yield pa.record_batch([part["doc_id"], *(pa.array(counts[c]) for c in names), pa.array(failed), pa.array(kept)],
                                      ["doc_id", *names, "base_failed", "kept"])

    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in names), "base_failed boolean", "kept boolean"])
    return docs.select("doc_id", "text").mapInArrow(judged, schema)
