"""Toxicity scores from a weighted lexicon, found by Aho-Corasick in folded text.

Folding undoes common disguises: case, look-alike letters of other alphabets and
digits or signs that stand for letters.  The lexicon is learnt from labelled
documents: terms that mark toxic ones, weighted by how much likelier they are
there.  Phrases in which a term is harmless are exceptions and cancel it: a few
are given, and others are learnt from clean documents that have them.  The score
is a probability, fitted to the same labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root

SAMPLE_LABELS = 20_000  # labelled documents that the lexicon is learnt from, chosen by hash
MIN_TOXIC_DOCS = 5
MIN_LOG_ODDS = 2.0
MIN_CLEAN_DOCS = 5  # for a phrase to be an exception, none of them toxic

# Look-alikes and the Latin letters they pass for.
FOLDS = str.maketrans({
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x",  # Cyrillic
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",  # Greek
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
})
_MARK_IN_WORD = re.compile(r"!(?=[^\W_])")  # an "i" unless it ends the word

# Phrases in which a word of abuse is no abuse.
EXCEPTIONS = ("trash can", "trash bin", "take out the trash", "sore loser", "circus clown", "clown fish")


def fold(text: str) -> str:
    return _MARK_IN_WORD.sub("i", text.lower()).translate(FOLDS)


def folded_words(text: str | None) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in fold(text or "")).split()


@dataclass
class Lexicon:
    """Term weights, exception phrases and the calibration of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -1.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def density(self, text: str) -> float:
        """Summed weights of whole-word matches per square root of a hundred characters.

        The root keeps a single insult visible in a long text while a text full
        of them still scores higher than one with the same number in more words.
        """
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(fold(term), (len(fold(term)), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(fold(phrase), (len(fold(phrase)), 0.0))
            self._automaton.make_automaton()
        if not len(self._automaton):
            return 0.0
        text = fold(text)
        found = []
        for last, (size, weight) in self._automaton.iter(text):
            start, end = last + 1 - size, last + 1
            if not (start and text[start - 1].isalpha() or text[end:end + 1].isalpha()):
                found.append((start, end, weight))
        if not found:
            return 0.0
        excused = [(s, e) for s, e, w in found if not w]
        total = sum(w for s, e, w in found if not any(a <= s and e <= b for a, b in excused))
        return total / math.sqrt(max(len(text), 100) / 100)

    def score(self, text: str | None) -> float:
        """From 0 to 1; an empty or null text scores lowest."""
        return 1 / (1 + math.exp(-self.offset - self.slope * self.density(text))) if text else 1 / (1 + math.exp(-self.offset))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            found = pa.array([w for w in set(folded_words(text)) if 3 <= len(w) <= 40], pa.string())
            yield pa.record_batch([found, pa.array(np.full(len(found), toxic, np.int32))], ["term", "toxic"])


def _phrases(terms: set[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every text with the word before or after them, as they stand there."""
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = folded_words(text)
            pairs = {f"{a} {b}" for a, b in zip(words, words[1:]) if (a in terms) != (b in terms)}
            yield pa.record_batch([pa.array(list(pairs), pa.string()), pa.array(np.full(len(pairs), toxic, np.int32))], ["term", "toxic"])


def fit_probability(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps; a weak prior keeps separable labels finite."""
    inputs = np.stack((density, np.ones(len(density))), axis=1)
    prior, weights = np.array([1.0, -1.0]), np.array([1.0, -1.0])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - expected) - (weights - prior)
        bend = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
    return max(float(weights[0]), 0.0), min(float(weights[1]), -0.1)  # a text without any term is never toxic


def learn_lexicon(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE_LABELS) -> Lexicon:
    """A lexicon from documents with a label in ``labels`` (doc_id, toxic) for which ``usable`` holds.

    At most ``sample`` labelled documents are read, and the lexicon has every
    term that marks toxic ones among them; the bound belongs to the model.
    Without toxic examples the lexicon is empty and all scores are low.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(usable).select("doc_id", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    sizes = examples.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    if not toxic:
        return Lexicon({})

    def counted(found) -> DataFrame:
        return examples.mapInArrow(found, "term string, toxic int").groupBy("term").agg(
            F.sum("toxic").alias("bad"), F.count("*").alias("all"))

    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("all") - F.col("bad") + 0.5) / (clean + 1))
    terms = counted(_words).where(F.col("bad") >= MIN_TOXIC_DOCS).select("term", odds.alias("weight")).where(
        F.col("weight") >= MIN_LOG_ODDS).collect()
    weights = {r["term"]: r["weight"] for r in terms}
    harmless = counted(partial(_phrases, set(weights))).where((F.col("bad") == 0) & (F.col("all") >= MIN_CLEAN_DOCS)).collect()
    lexicon = Lexicon(weights, tuple(dict.fromkeys((*EXCEPTIONS, *sorted(r["term"] for r in harmless)))))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([lexicon.density(t.as_py() or "") for t in batch["text"]], pa.float64()), batch["toxic"]],
                                  ["density", "toxic"])

    fitted = examples.mapInArrow(densities, "density double, toxic int").toArrow()
    lexicon.slope, lexicon.offset = fit_probability(fitted["density"].to_numpy(), fitted["toxic"].to_numpy())
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; toxic from a score of 0.5 on.

    Null and empty texts score lowest, repeated rows are scored again, and a
    text of any length counts whole.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([lexicon.score(t.as_py()) for t in batch["text"]], float)
            yield pa.record_batch([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double, predicted int")


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs``, all columns, without the documents that score 0.5 or more; those with a null text stay."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.score(t.as_py()) < 0.5 for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
