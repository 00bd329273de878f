"""Periodic runs, license notices and spelling variants against plain versions of what they compute.

All texts are invented for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import license_notices, periodic_runs, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by comparing all words at every lag."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                inner = words[start:start + length]
                if not any(inner[q:] == inner[:-q] for q in range(1, period)):
                    runs.append((start, length, period))
            start = max(end, start) + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_texts() -> list[str | None]:
    pick = random.Random(5)
    texts = [None, "", "  \n", "one", "a " * 23, "a " * 24, "  " * 30, "a b " * 12 + "a", "x " + "a b c d e f g h i " * 3 + "z"]
    for _ in range(150):
        words = []
        for _ in range(pick.randint(1, 6)):
            base = [pick.choice("abcdefghé中"[:pick.choice([1, 2, 3, 10])]) for _ in range(pick.randint(1, 25))]
            words += (base * 9)[:pick.randint(1, 90)]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    texts.append(" ".join(pick.choice("abc") for _ in range(3000)) + " a b" * 2000)
    return texts


def test_periodic_runs_equal_a_comparison_of_all_lags(spark):
    texts = periodic_texts() * 2  # repeated rows
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "start int, text string, runs string").repartition(3)
    found = periodic_runs.collapse_periodic_runs(docs).withColumn("best", periodic_runs.strongest_run(F.col("runs")))
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(texts[row["document"]["start"]] or "")
        runs = plain_runs(words[:3000]) if len(words) > 3000 else plain_runs(words)
        if len(words) > 3000:
            assert row["runs"][-1]["length"] >= 4000
            continue
        assert [tuple(run) for run in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda run: (run[1] * math.lcm(*range(1, 31)) // run[2] if run[2] <= 30 else 0, -run[0], -run[2]), default=None)
        assert (tuple(row["best"]) if row["best"] else None) == best


def test_periodic_runs_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert periodic_runs.collapse_periodic_runs(docs).collect() == []


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def misspelt_texts() -> list[str | None]:
    pick = random.Random(11)
    parts = ["ver", "ein", "keit", "ung", "ä", "ß", "tion", "a", "e", "st"]
    words = ["".join(pick.choice(parts) for _ in range(pick.randint(3, 5))) for _ in range(120)]
    for word in words[:90]:
        at = pick.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + "q" + word[at:], word[:at] + "z" + word[at + 1:]]
    words.append("z" * 5000)
    texts = [" ".join([word] * pick.choice([1, 2, 3, 25, 300])) for word in words]
    return [None, "", "short 123", "Großen’GROßEN Änderung änderung", "中verlassen中verlassen",
            "wanderungen " * 400, "wanderunge " * 30, "wanderung " * 2, *texts, *texts[:40]]


@pytest.mark.parametrize("share", [1 / 3000, 1 / 100])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, share):
    monkeypatch.setattr(spelling_variants, "FREQUENT_SHARE", share)
    texts = misspelt_texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        near_counts[word] = len(near)
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    expected = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.add((word, forms[word], root, n, near_counts[word], counts[forms[word]] if forms[word] else None))
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    rows = spelling_variants.spelling_variants(docs).collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)
    assert any(row["form"] and row["root"] != row["form"] for row in rows)


def test_spelling_variants_of_no_documents(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def notice_texts() -> list[str | None]:
    pick = random.Random(3)
    filler = "stone river the of and to this software license under any work file copy general public version".split()
    texts = [
        None, "", "...", "under the MIT License", "x Under-the\nMIT. license, CC BY-NC 4.0 (cc by nc cc by nc)", "sunder the mit license",
        "under the mit licençe", "Apache License, Version 2.0", "Kc by nc",
    ]
    for _, notice in license_notices.NOTICES:
        for missing in (0, 1, 3, 6):
            words = notice.split()
            for _ in range(missing):
                words.pop(pick.randrange(len(words)))
            before = [pick.choice(filler) for _ in range(pick.randint(0, 80))]
            texts.append(" ".join(before + words + [pick.choice(filler) for _ in range(pick.randint(0, 200))]))
    texts.append(" ".join(pick.choice(filler) for _ in range(20000)) + " under the mit license")
    return texts


def test_licenses_equal_a_comparison_of_all_blocks(spark):
    texts = notice_texts() * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "block int, text string, label string").repartition(3)
    rows = license_notices.scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    seen = set()
    for row in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[row["document"]["block"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places, base = [], set()
        for phrase, label in license_notices.PHRASES.items():
            phrase = phrase.split()
            at = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
            places += at
            base |= {label} if at else set()
        labels, best = set(base), 0.0
        for label, notice in license_notices.NOTICES:
            notice = re.findall("[a-z0-9]+", notice.lower())
            for start in range(0, len(words), len(notice)):
                share = len(set(notice) & set(words[start:start + 2 * len(notice)])) / len(set(notice))
                if share >= license_notices.LEAST_SHARE - 1e-9:
                    labels.add(label)
                    best = max(best, share)
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted(base)) and row["labels"] == ",".join(sorted(labels))
        assert row["score"] == pytest.approx(1.0 if places else best)
        seen |= labels
    assert seen == {label for label, _ in license_notices.NOTICES}


def test_licenses_of_no_documents(spark):
    assert license_notices.scan_licenses(spark.createDataFrame([], "text string")).collect() == []
