"""Spelling variants: words one letter apart, grouped under their frequent form.

The index over all words is made of grams of variable length.  A dictionary names the
two- and three-letter grams that are too frequent to tell words apart; a gram that
starts with one of them is extended by a letter, up to four.  Every place of a word
starts one gram, which depends on the letters it covers alone.  An edit therefore
affects the grams that cover its place, and all others stand unchanged in the edited
word.  So two words one edit apart agree, for some place in each, in *all* grams
that the place leaves unaffected.  Merging the inverted lists of those grams is one
equi-join on their common hash, and the exact distance decides about the few pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text_arrays import slices
from ledgerwise.session import checkpoint_root

LEAST_LETTERS = 7
LEAST_COPIES = 2
FORM_RATIO = 10  # a form is at least this many times as frequent as its variant
SHORTEST_GRAM = 2
LONGEST_GRAM = 4
FREQUENT_SHARE = 1 / 3000  # of all gram places; so the dictionary has at most 3000 grams of each length
COUNTED_BYTES = 8 << 20  # of text whose words are counted together before the shuffle

# Letters are a-z and U+00C0 to U+00FF, which UTF-8 writes as byte C3 and one more.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b == 0xC3 or 0x80 <= b <= 0xBF else 32 for b in range(256))
_STRAY = re.compile(rb"(?<!\xc3)[\x80-\xbf]+")

_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E68


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of letters as UTF-8, with only A-Z lower-cased."""
    return _STRAY.sub(b" ", text.encode().translate(_LETTERS)).split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=COUNTED_BYTES):
            counts = Counter()
            for text in part["text"]:
                counts.update(letter_runs(text.as_py() or ""))
            least = [w for w in counts if len(w) >= LEAST_LETTERS]
            yield pa.record_batch([pa.array(least, pa.binary()).cast(pa.string()), pa.array([counts[w] for w in least], pa.int64())], ["word", "n"])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for word in batch["word"].to_pylist():
            word = f"^{word}$"
            for size in range(SHORTEST_GRAM, LONGEST_GRAM):
                counts.update([word[i:i + size] for i in range(len(word) - size + 1)])
    yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])


def gram_ends(word: str, frequent: set[str]) -> list[int]:
    """Where the gram that starts at each place of ``word`` ends."""
    ends = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and word[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def unaffected_grams(word: str, frequent: set[str]) -> set[int]:
    """A hash of the grams that an edit leaves unaffected, for every place of an edit.

    The grams before the place cover a beginning of the word, those after it an end.
    Both are hashed letter by letter, so a long word costs time in proportion to its length.
    """
    word = f"^{word}$"
    size, ends = len(word), gram_ends(word, frequent)
    head, tail = [0], [0]
    for letter, last in zip(word, reversed(word)):
        head.append((head[-1] * _BASE + ord(letter)) % _PRIME)
        tail.append((tail[-1] * _BASE + ord(last)) % _PRIME)
    reach = [0] * (size + 1)  # the greatest end of a gram that ends at or before each place
    for end in ends:
        reach[end] = end
    hashes = set()
    for place in range(1, size):
        reach[place] = before = max(reach[place], reach[place - 1])
        for after in (place, place + 1):  # a letter put in before this place; this letter replaced or taken out
            if after < size or place < size - 1:
                start = after if after < len(ends) else size
                hashes.add((head[before] * 3 + tail[size - start] * 5 + 1) * _BASE % _PRIME)
    return hashes


def _index(frequent: set[str]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [list(unaffected_grams(word, frequent)) for word in batch["word"].to_pylist()]
            yield pa.record_batch([batch["word"], batch["n"], pa.array(grams, pa.list_(pa.int64()))], ["word", "n", "grams"])
    return index


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: letter runs of ``docs`` (text) with enough letters and occurrences."""
    return (
        docs.select("text").mapInArrow(_count_words, "word string, n bigint")
        .where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_COPIES)
    )


def frequent_grams(words: DataFrame) -> set[str]:
    """The dictionary's frequent grams: at most 3000 of each length, whatever the number of words."""
    counts = words.select("word").mapInArrow(_gram_counts, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    of_size = F.char_length("gram").alias("size")
    least = {r["size"]: r["n"] * FREQUENT_SHARE for r in counts.groupBy(of_size).agg(F.sum("n").alias("n")).collect()}
    kept = F.lit(False)
    for size, n in least.items():
        kept = kept | ((F.char_length("gram") == size) & (F.col("n") > n))
    return {r["gram"] for r in counts.where(kept).select("gram").collect()}


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every pair of ``words`` (word, n) exactly one edit apart, both ways round."""
    index = words.select("word", "n").mapInArrow(_index(frequent_grams(words)), "word string, n bigint, grams array<bigint>")
    lists = index.select("word", "n", F.explode("grams").alias("grams"))
    others = lists.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "grams")
    pairs = lists.join(others, "grams").where("word < other").where(F.levenshtein("word", "other", 1) == 1)
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    turn = F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(turn.alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row per word of ``docs`` (text).

    Words are runs of at least 7 letters that occur at least twice.  Words exactly one
    inserted, deleted or replaced letter apart are near.  ``form`` is the most frequent
    near word (of equals the smallest) if it is at least 10 times as frequent, and
    ``root`` the end of the chain of forms.  Repeated rows count as often as they
    occur; null and empty texts have no words; a very long text is counted whole.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs).checkpoint()
    # The greatest count wins and then the smallest word, so the least of (-count, word).
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best"))
    near = near.select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))
    judged = words.join(near, "word", "left")
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")).checkpoint()
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:  # every pass doubles the distance, and a form is 10 times as frequent, so few passes suffice
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
