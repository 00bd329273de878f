"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of four-character sequences, learnt from all texts
labelled with it.  The models' probabilities lie side by side in one table per
order, sorted by the hash of the characters.  A text gets the language with the
lowest cross-entropy per character; it is rejected if that is higher than almost
all learnt texts of the language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text_arrays import mix, slices
from ledgerwise.session import checkpoint_root

ORDER = 4
DISCOUNT = 0.75
CALIBRATION_QUANTILE = 0.99  # share of a language's learnt texts within its rejection limit
SCORE_CHARS = 64  # evidence beyond so many characters makes a score no surer
UNKNOWN = "und"

_CHAR = np.uint64(16)
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself (at most 16 bits) if a letter, else a space."""
    return np.array([min(c, 0xFFFF) if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.uint16)


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All four-character sequences of lower-cased texts, 16 bits a character, and their texts' numbers."""
    texts = [f"   {t} " for t in pc.utf8_lower(pc.fill_null(column, "")).to_pylist()]
    chars = _letters()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].astype(np.uint64)
    packed = chars[3:] | chars[2:-1] << _CHAR | chars[1:-2] << np.uint64(32) | chars[:-3] << np.uint64(48)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    doc = np.repeat(np.arange(len(texts)), lengths)[3:]
    place = np.arange(3, len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)[3:]
    used = (place >= 3) & ((chars[3:] != _SPACE) | (chars[2:-1] != _SPACE))
    return packed[used], doc[used]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(counts, at)


_HELD_SEQUENCES = 1 << 21


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list] = {}

    def rows(lang: str) -> pa.RecordBatch:
        keys, counts = _summed(*map(np.concatenate, zip(*held.pop(lang))))
        return pa.record_batch([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
                               ["lang", "sequence", "n"])

    for batch in batches:
        for part in slices(batch):
            langs = np.array(part["lang"].to_pylist(), object)
            packed, doc = sequences(part["text"])
            for lang in set(langs):
                own = packed[langs[doc] == lang]
                if len(own):
                    held.setdefault(lang, []).append(_summed(own, np.ones(len(own), np.int64)))
                    if sum(len(k) for k, _ in held[lang]) > _HELD_SEQUENCES:
                        merged = _summed(*map(np.concatenate, zip(*held[lang])))
                        held[lang] = [merged]
                        if len(merged[0]) > _HELD_SEQUENCES // 2:
                            yield rows(lang)
    for lang in list(held):
        yield rows(lang)


class _Counts:
    """Kneser-Ney statistics of one language, for orders 1 to 4."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.grams, self.contexts = {}, {}
        for order in range(ORDER, 0, -1):
            keys, counts = _summed(keys, counts)
            self.grams[order] = keys, counts
            context, total = _summed(keys >> _CHAR, counts)
            kinds = _summed(keys >> _CHAR, np.ones(len(keys), np.int64))[1]
            self.contexts[order] = context, total, DISCOUNT * kinds / total
            # A lower order counts the different characters before a sequence.
            keys, counts = keys & np.uint64((1 << 16 * (order - 1)) - 1), np.ones(len(keys), np.int64)

    @staticmethod
    def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def backoff(self, order: int, contexts: np.ndarray) -> np.ndarray:
        keys, _, weight = self.contexts[order]
        at, known = self._at(keys, contexts)
        return np.where(known, weight[at], 1.0)

    def probability(self, order: int, wanted: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.full(len(wanted), 1 / (len(self.grams[1][0]) + 1))
        keys, counts = self.grams[order]
        at, known = self._at(keys, wanted)
        contexts, totals, _ = self.contexts[order]
        total = totals[self._at(contexts, wanted >> _CHAR)[0]]
        own = np.where(known, (counts[at] - DISCOUNT) / total, 0.0)
        lower = self.probability(order - 1, wanted & np.uint64((1 << 16 * (order - 1)) - 1))
        return own + self.backoff(order, wanted >> _CHAR) * lower


class HashTable:
    """Rows of values under sorted 64-bit hashes, found through the hashes' leading bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], np.zeros((1, values.shape[1])), axis=0).astype(np.float32)
        first = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.first = first.astype(np.int32)
        self.steps = int(np.diff(np.append(first, len(keys))).max(initial=0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, and whether each key is there."""
        wanted = mix(keys)
        at = self.first[wanted >> self.shift]
        for _ in range(self.steps):
            at = at + (self.hashes[at] < wanted)
        return at, self.hashes[at] == wanted


@dataclass
class LanguageModels:
    langs: list[str]
    grams: dict[int, HashTable]
    backoffs: dict[int, HashTable]
    limits: np.ndarray

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural logarithms, one column for each language."""
        if order == 0:
            return np.full((len(keys), len(self.langs)), np.log(1e-5), np.float32)
        at, known = self.grams[order].find(keys)
        out = self.grams[order].values[at]
        missing = np.flatnonzero(~known)
        if len(missing):
            rest = keys[missing]
            at, known = self.backoffs[order].find(rest >> _CHAR)
            lower = self.log_probabilities(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            out[missing] = lower + np.where(known[:, None], self.backoffs[order].values[at], np.float32(0))
        return out

    def cross_entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character for each text and language, and the texts' scored characters."""
        keys, doc = sequences(column)
        counts = np.bincount(doc, minlength=len(column))
        sums = np.zeros((len(column), len(self.langs)))
        if len(keys):
            there = np.flatnonzero(counts)
            starts = np.searchsorted(doc, there)
            sums[there] = np.add.reduceat(self.log_probabilities(keys), starts, axis=0, dtype=np.float64)
        return -sums / np.maximum(counts, 1)[:, None], counts


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Models from every row of ``docs`` (doc_id, text, lang) with a text and a language.

    Sequences are counted where the texts are, and only the distinct ones with
    their counts reach the driver.  A model keeps all of them, so it grows with
    the corpus, as slowly as new sequences of four characters turn up.  A second
    pass over all these texts sets the rejection limits.
    """
    checkpoint_root(docs.sparkSession)
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = usable.mapInArrow(_counted, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(
        F.sum("n").alias("n")).toArrow().combine_chunks()
    coded = counts["lang"].combine_chunks().dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    keys, n = counts["sequence"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    langs = sorted(names)
    own = [_Counts(keys[codes == names.index(x)], n[codes == names.index(x)]) for x in langs]
    grams, backoffs = {}, {}
    for order in range(1, ORDER + 1) if langs else ():
        known = np.unique(np.concatenate([c.grams[order][0] for c in own]))
        grams[order] = HashTable(known, np.log(np.stack([c.probability(order, known) for c in own], axis=1)))
        known = np.unique(np.concatenate([c.contexts[order][0] for c in own]))
        backoffs[order] = HashTable(known, np.log(np.stack([c.backoff(order, known) for c in own], axis=1)))
    models = LanguageModels(langs, grams, backoffs, np.full(len(langs), np.inf))
    if langs:
        typical = predict_languages(usable, models).where(F.col("lang_pred") != UNKNOWN).groupBy("lang_pred").agg(
            F.percentile_approx("cross_entropy", CALIBRATION_QUANTILE)).collect()
        models.limits = np.array([dict(map(tuple, typical)).get(x, np.inf) for x in langs])
    return models


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id, lang_pred, score, cross_entropy, rejected`` for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learnt.  The score is the language's share of the
    likelihood, tempered to at most 64 characters of evidence.  A rejected text
    keeps its nearest language.  A repeated row is judged again; a text counts
    whole, however long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.langs, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                best, score, lowest, rejected = np.full(n, -1), np.zeros(n), np.zeros(n), np.ones(n, bool)
                if models.langs:
                    entropy, chars = models.cross_entropies(part["text"])
                    nearest, lowest = entropy.argmin(axis=1), entropy.min(axis=1)
                    evidence = np.minimum(chars, SCORE_CHARS)[:, None]
                    score = np.where(chars > 0, 1 / np.exp((lowest[:, None] - entropy) * evidence).sum(axis=1), 0.0)
                    best = np.where(chars > 0, nearest, -1)
                    rejected = (chars == 0) | (lowest > models.limits[nearest])
                yield pa.record_batch(
                    [part["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(lowest), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        predicted, "doc_id bigint, lang_pred string, score double, cross_entropy double, rejected boolean")
