"""Training-data operators against plain versions of what they compute, on small tables.

All texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwise.llm import (
    components, decontamination, language_id, near_dedup, packing, quality_net, quality_rules, repeated_passages, sharding,
    text_arrays, toxicity, url_reputation,
)

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean prairie quarry ridge".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "."]) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and blank texts, copies, shared passages, a long text and a null id."""
    passage = prose(1, 40)
    edited = prose(2, 300).split()
    edited[150] = "changed"
    return [
        (5, prose(2, 300)), (3, None), (4, ""), (9, " \n\t "), (7, passage), (8, prose(3, 30) + "\n" + passage + "\n" + prose(4, 9)),
        (1, "é" * 60), (2, "é" * 59 + "x"), (6, prose(2, 300)), (10, " ".join(edited)), (11, prose(5, 20000)), (12, "short"),
        (13, "short"), (None, passage), (14, "same line\nsame line\n\nsame line"), (15, "a  b \n c  d<|endoftext|> e "),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside doc_id and text carry names that the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in odd_texts()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, block string, score int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def passage_cuts(rows) -> dict:
    first, out = {}, {}
    rows = sorted((i, (t or "").encode()) for i, t in rows if i is not None)
    for i, raw in rows:
        for at in range(len(raw) - 49):
            first.setdefault(raw[at:at + 50], i)
    for i, raw in rows:
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if first[raw[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_passages_match_brute_force(docs, no_docs):
    cut = repeated_passages.remove_repeated_passages(docs)
    got = {r["document"]["doc_id"]: r for r in cut.collect()}
    for i, expected in passage_cuts(odd_texts()).items():
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == expected, i
    assert got[None]["n_removed"] == 0 and got[None]["document"]["text"] == prose(1, 40)
    assert got[5]["document"]["text"] == prose(2, 300) and got[5]["document"]["block"] == "x"
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_longest_previous_factors_equal_all_comparisons():
    pick = random.Random(8)
    shared = lambda a, b: len(os.path.commonprefix([a, b]))
    for _ in range(200):
        texts = ["".join(pick.choices("ab", k=pick.randint(1, 14))) for _ in range(pick.randint(1, 5))]
        order = sorted((text[i:], d) for d, text in enumerate(texts) for i in range(len(text)))
        doc = np.array([d for _, d in order])
        common = np.array([0] + [shared(a, b) for (a, _), (b, _) in zip(order, order[1:])])
        expected = [max((shared(a, b) for b, e in order if e < d), default=0) for a, d in order]
        assert repeated_passages.longest_previous_factors(doc, common).tolist() == expected
        assert repeated_passages.longest_previous_factors(doc, common, 3).tolist() == [x if x >= 3 else 0 for x in expected]


def test_repeated_passages_across_blocks(spark, monkeypatch):
    """Small blocks, so that every match crosses blocks."""
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 2000)
    passages = [prose(100 + i, 12) for i in range(6)]
    rows = [(i, " ".join([prose(i, 25), passages[i % 6], prose(50 + i, 8), passages[i * i % 6][:70]])) for i in range(80)]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    expected = passage_cuts(rows)
    for r in got.collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == expected[r["document"]["doc_id"]]


def test_passages_twice_in_one_document_are_cut_twice(spark, monkeypatch):
    """The smaller document has the passage in other surroundings, in the same block or in another."""
    passage, line = prose(200, 50)[:300], "-" * 400
    rows = [(i, f"{prose(i, 20)} {passage} {prose(300 + i, 20)}") for i in range(3)]
    rows += [(i, f"{passage}{line}{prose(i, 9)}{line[:90]}{passage}{line}{passage}") for i in range(3, 40)]
    for size, limit in ((2000, 1 << 14), (1 << 20, 1 << 14), (9000, 10), (1 << 20, 0)):
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", size)
        monkeypatch.setattr(repeated_passages, "SORTED_ROWS", limit)
        got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
        found = {r["document"]["doc_id"]: tuple(r[1:]) for r in got.collect()}
        assert found == passage_cuts(rows)


def test_no_key_gathers_a_row_for_each_document_with_a_common_line():
    line = prose(400, 30)[:120]
    texts = [f"{random.Random(i).random()} {i} {line} {i * i} {random.Random(-i).random()} and so on, page {i}" for i in range(2000)]
    blocks = [pa.table({"doc_id": range(i, i + 200), "text": texts[i:i + 200], "block": [i] * 200}) for i in range(0, 2000, 200)]
    none = pa.table({"doc_id": pa.array([], pa.int64())})
    found = [b for block in blocks for b in repeated_passages._block_anchors(block, none).to_batches()]
    shared = pa.Table.from_batches(repeated_passages._shared_anchors(iter(found), 100))
    shared = shared.append_column("doc_id", pa.nulls(len(shared), pa.int64()))
    rows = pa.concat_tables(repeated_passages._surroundings(block, shared) for block in blocks)
    keys = Counter(rows.filter(rows["around"].is_valid())["key"].to_pylist())
    assert max(keys.values()) <= 100


def shingle_counts(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def plain_similarity(a: Counter, b: Counter) -> float:
    return sum(1 / sum(max(a[y] / a[x], b[y] / b[x]) for y in a | b) for x in a.keys() & b.keys())


def test_probability_jaccard_is_its_definition():
    pick = random.Random(3)
    for _ in range(20):
        a, b = (Counter(pick.choices(range(12), k=15)) for _ in range(2))
        arrays = [x for c in (a, b) for x in (np.array(sorted(c)), np.array([c[k] for k in sorted(c)]))]
        assert near_dedup.probability_jaccard(*arrays) == pytest.approx(plain_similarity(a, b))


def test_prob_min_hash_estimates_the_similarity():
    a, b = np.arange(1, 41, dtype=np.uint64), np.arange(11, 51, dtype=np.uint64)
    weight = np.arange(1, 41) % 3 + 1
    registers = 4000
    winners = near_dedup.prob_min_hash(np.repeat([0, 1], 40), np.append(a, b), np.append(weight, weight), 2, registers)
    exact = near_dedup.probability_jaccard(a, weight, b, weight)
    assert abs((winners[0] == winners[1]).mean() - exact) < 4 * (exact * (1 - exact) / registers) ** 0.5


def linked_classes(rows) -> dict:
    sets = {i: shingle_counts(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    leader = {i: i for i in sets}
    find = lambda i: i if leader[i] == i else find(leader[i])
    for i, j in {(i, j) for held in holders.values() for i in held for j in held if i < j}:
        if find(i) != find(j) and plain_similarity(sets[i], sets[j]) >= 0.8:
            low, high = sorted((find(i), find(j)))
            leader[high] = low
    return {i: find(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    got = near_dedup.near_duplicate_classes(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in got if r["doc_id"] is not None}
    assert classes == linked_classes([x for x in odd_texts() if x[0] is not None])
    assert len(got) == len(odd_texts()) and near_dedup.near_duplicate_classes(no_docs).count() == 0
    pick, rows = random.Random(8), []
    for family in range(12):
        base = prose(200 + family, 120).split()
        for k in range(family + 1):
            words = list(base)
            for _ in range(k % 4):
                words[pick.randrange(len(words))] = f"edit{pick.randrange(1000)}"
            rows.append((len(rows), " ".join(words)))
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == linked_classes(rows)


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 20_000])
def test_links_in_buckets_of_many_unlike_texts_are_found(spark, monkeypatch, block_bytes):
    """Texts of one template share buckets without being similar; only some have a close partner.

    Small blocks spread the texts of one bucket over several tasks.
    """
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    pick, template, rows = random.Random(5), prose(900, 100).split(), []
    for _ in range(20):
        words = list(template)
        for i in pick.sample(range(5, 95, 5), 3):
            words[i] = f"own{pick.randrange(10**6)}"
        near = list(words)
        near[pick.randrange(5, 95)] = "near"
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(near))]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = linked_classes(rows)
    assert len(set(expected.values())) > 5
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(frame).collect()} == expected


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 12_000])
def test_remaining_classes_of_a_bucket_are_all_compared(spark, monkeypatch, block_bytes):
    """One bucket with a large class and strangers, two of which are alike."""
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    texts = [(i, prose(40, 80) + f" copy{i}") for i in range(12)] + [(20 + i, prose(60 + i, 80)) for i in range(6)]
    texts += [(40, prose(63, 80) + " more")]
    doc, shingle, weight = near_dedup.shingles(pa.array([t for _, t in texts]), 5)
    bands = dict(zip([i for i, _ in texts], near_dedup.band_keys(doc, shingle, weight, len(texts))))
    shared = int(next(k for k in bands[23] if k in bands[40]))
    node = lambda i: (i, f"digest{i}")
    nodes = "struct<doc_id: bigint, digest: string>"
    members = spark.createDataFrame(
        [(shared, node(i), node(0 if i < 12 else i), len(t) + near_dedup.TEXT_COST) for i, t in texts],
        f"key bigint, node {nodes}, component {nodes}, cost int")
    frame = spark.createDataFrame([(node(i), t) for i, t in texts], f"node {nodes}, text string")
    found = near_dedup._remaining_links(members, frame).collect()
    assert [sorted((r["a"]["doc_id"], r["b"]["doc_id"])) for r in found] == [[23, 40]]


def test_near_duplicates_among_repeated_rows_and_ids(spark):
    """A row delivered twice stays once, and every text of a doc_id is compared."""
    a, b = prose(300, 60), prose(301, 60)
    rows = [(1, a, "x"), (2, b, "y"), (2, a, "y"), (3, b, "z"), (4, prose(302, 60), "u"), (4, prose(302, 60), "u"), (None, a, "v")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `dotted.name` string")
    classes = sorted((r["doc_id"], r["class_id"]) for r in near_dedup.near_duplicate_classes(docs.where("doc_id > 0")).collect())
    assert classes == [(1, 1), (2, 1), (2, 2), (3, 2), (4, 4), (4, 4)]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["dotted.name"] for r in kept.collect()) == ["u", "v", "x", "y"]


def test_quality_rules_take_other_blanks_as_words(spark):
    docs = spark.createDataFrame([(1, "\u00a0 " * 30)], "doc_id bigint, text string")
    assert quality_rules.judge_quality(docs).first()["n_words"] == 30


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components.components(edges).collect()}
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_token_pieces_are_the_tokenizers_ids(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in packing.token_pieces(docs).collect():
        assert r["length"] == len(r["ids"]) <= 1024
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
    for i, text in odd_texts():
        parts = sorted(pieces[i])
        assert sum((p[2] for p in parts), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p[1] for p in parts] == [sum(len(q[2]) for q in parts[:k]) for k in range(len(parts))]
        assert all(len(p[2]) == 1024 for p in parts[1:])


def test_packing_is_gapless_and_tight(docs, no_docs):
    sequences = defaultdict(list)
    for r in packing.pack(packing.token_pieces(docs)).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert len(sequences) == -(-sum(n for p in sequences.values() for _, n in p) // 1024)
    whole = packing.packed_sequences(packing.pack(packing.token_pieces(docs))).collect()
    assert sum(len(r["ids"]) for r in whole) == sum(n for p in sequences.values() for _, n in p)
    assert packing.pack(packing.token_pieces(no_docs)).count() == 0


def test_local_search_dissolves_a_bin():
    lengths = [6, 4, 5, 3, 2]
    assert len(packing.local_search([[0], [1, 4], [2, 3]], lengths, 10)) == 2
    pick = random.Random(1)
    for top in (100, 60, 20):
        lengths = [pick.randint(1, top) for _ in range(400)]
        before = packing.best_fit(lengths, 100)
        after = packing.local_search([list(b) for b in before], lengths, 100)
        assert sorted(i for b in after for i in b) == list(range(400)) and len(after) <= len(before)
        assert all(sum(lengths[i] for i in b) <= 100 for b in after)


def test_local_search_takes_pairs_from_a_bin_of_many_items():
    lengths = [90, 6] + [5] * 17
    bins = packing.local_search([[0, 1], list(range(2, 19))], lengths, 100)
    assert sorted(sum(lengths[i] for i in b) for b in bins) == [81, 100]


def test_shards_are_even_and_keep_copies_together(spark, docs, no_docs):
    shards = defaultdict(list)
    for r in sharding.shard_documents(docs, 4).collect():
        shards[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sum(map(len, shards.values())) == len(odd_texts()) and sharding.shard_documents(no_docs, 4).count() == 0
    rows = [(i, prose(i % 300, 20)) for i in range(900)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 5).collect()
    texts, sizes = defaultdict(set), Counter()
    for r in placed:
        text = dict(rows)[r["doc_id"]]
        assert r["size"] == len(text) + 8 and r["text_crc32"] == zlib.crc32(text.encode())
        texts[text].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in texts.values()) and max(sizes.values()) < 1.02 * min(sizes.values())


def test_languages(spark, no_docs):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ein", "ung"], "cc": ["è", "eau", "qu"]}
    pick = random.Random(4)
    text = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30))
    known = spark.createDataFrame([(i, text(x), x) for i, x in enumerate(["aa", "bb", "cc"] * 20)] + [(99, None, "aa"), (98, "x", None)],
                                  "doc_id bigint, text string, lang string")
    models = language_id.learn_languages(known)
    own = [language_id._Counts(*np.unique(language_id.sequences(known.where("lang = 'aa' and text is not null").select("text")
                                                                 .toArrow()["text"].combine_chunks())[0], return_counts=True))]
    contexts = own[0].contexts[4][0][:20]
    following = own[0].grams[1][0]
    for context in contexts:  # over the known characters and one for all others, probabilities sum to 1
        total = own[0].probability(4, (context << np.uint64(16)) | following).sum()
        other = own[0].probability(4, np.array([(context << np.uint64(16)) | np.uint64(1)])).sum()
        assert total + other == pytest.approx(1)
    new = [(i, text(x), x) for i, x in enumerate(["aa", "bb", "cc"] * 5)] + [(50, None, "und"), (51, "12 !", "und"), (52, "", "und")]
    got = by_id(language_id.predict_languages(spark.createDataFrame(new, "doc_id bigint, text string, lang string"), models))
    assert all(got[i]["lang_pred"] == x and 0 <= got[i]["score"] <= 1 for i, _, x in new)
    nothing = language_id.learn_languages(known.where("false"))
    assert {r["lang_pred"] for r in language_id.predict_languages(known, nothing).collect()} == {"und"}


def test_all_texts_of_a_language_set_its_rejection_limit(spark):
    pick = random.Random(6)
    rows = [(i, "".join(pick.choices("abcdefghijklmnop", range(1, 17), k=pick.randint(5, 40))), "aa") for i in range(20_000)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    models = language_id.learn_languages(known)
    entropies = sorted(r["cross_entropy"] for r in language_id.predict_languages(known, models).collect())
    assert entropies[19_796] <= models.limits[0] <= entropies[19_802]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 2000 else set()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_rule_order(spark, docs, no_docs):
    rows = odd_texts() + [(20, prose(6, 15) + " " + prose(6, 15) + " tail"), (21, "# " * 30 + prose(7, 30)), (22, prose(8, 50))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    results = []
    for order in (None, sorted(quality_rules.RULES)):
        got = by_id(quality_rules.judge_quality(df, order))
        results.append({i: r["kept"] for i, r in got.items()})
        for i, text in rows:
            r, counts = got[i], plain_counts(text)
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts, i
            assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert results[0] == results[1] and results[0][22] and not results[0][21] and not results[0][20]
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_toxicity_sees_through_disguise(spark, no_docs):
    lexicon = toxicity.Lexicon({"wretch": 3.0})
    assert lexicon.score("you " + "wrеtсh") == lexicon.score("you WR3TCH") > 0.5 > lexicon.score("you stretch")
    assert toxicity.Lexicon({"clown": 3.0}).score("the circus clown") < 0.5 < toxicity.Lexicon({"clown": 3.0}).score("a clown!!")
    texts = [(i, prose(i, 40) + (" wretch" if i % 4 == 0 else "")) for i in range(200)] + [(500, None), (501, "")]
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200, 2)], "doc_id bigint, toxic int")
    learnt = toxicity.learn_lexicon(df, labels, F.lit(True))
    got = by_id(toxicity.toxicity_scores(df, learnt))
    assert all(got[i]["predicted"] == int(i < 200 and i % 4 == 0) for i, _ in texts)
    assert toxicity.drop_toxic(df, learnt).count() == 152
    assert toxicity.toxicity_scores(df, toxicity.learn_lexicon(no_docs, labels, F.lit(True))).where("predicted = 1").count() == 0


def test_toxicity_terms_count_once_and_exceptions_are_learnt(spark):
    both = toxicity.Lexicon({"clown": 3.0, "clowni": 3.0})
    assert both.density("a clown!") == both.density("a clown") == 3.0 and toxicity.fold("id!ot!") == "idiot!"
    insult = ["", " you weasel", " weasel word"]  # the last one is harmless
    texts = [(i, prose(i, 20) + insult[i % 3] + ".") for i in range(90)] + [(i, prose(i, 20)) for i in range(90, 300)]
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 90 and i % 3 == 1)) for i in range(300)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(df, labels, F.lit(True))
    assert "weasel word" in lexicon.exceptions and "you weasel" not in lexicon.exceptions
    got = by_id(toxicity.toxicity_scores(df, lexicon))
    assert all(r["predicted"] == int(i < 90 and i % 3 == 1) for i, r in got.items())


def test_toxicity_probability_fits_its_labels():
    density = np.repeat([0.0, 1.0, 2.0, 3.0], 1000)
    toxic = np.concatenate([np.arange(1000) < 1000 * p for p in (0.02, 0.12, 0.5, 0.88)]).astype(int)
    slope, offset = toxicity.fit_probability(density, toxic)
    assert 1 / (1 + np.exp(-offset - slope * 2)) == pytest.approx(0.5, abs=0.03) and slope == pytest.approx(2, abs=0.1)


def test_quality_network_looks_at_long_texts_in_parts(monkeypatch):
    texts = pa.array([prose(1, 300), "", prose(2, 3), prose(3, 900), None, prose(4, 40)])
    labels, net = np.array([1, 0, 1, 0, 1, 0], np.float32), quality_net.ByteNetwork.fresh(0.5)
    whole = net.score(texts), net.gradient(*text_arrays.utf8(texts), labels)
    for rows in (1, 2, 7, 64):
        monkeypatch.setattr(quality_net, "_PART_ROWS", rows)
        assert np.allclose(net.score(texts), whole[0], atol=1e-5)
        assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(net.gradient(*text_arrays.utf8(texts), labels), whole[1]))


def test_quality_network_gradient_and_learning(spark, no_docs):
    from ledgerwise.llm.text_arrays import utf8

    texts, labels = pa.array([prose(1, 30), "## ** " * 9, "", None, prose(2, 5)]), np.array([1, 0, 1, 0, 1], np.float32)
    net = quality_net.ByteNetwork.fresh(0.5)
    for name in ("embedding", "filters", "bias", "weights", "offset"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    loss = lambda: np.mean(np.logaddexp(0, (1 - 2 * labels) * net.forward(*utf8(texts))))
    gradient = net.gradient(*utf8(texts), labels)
    for weights, g in zip((net.embedding, net.filters, net.bias, net.weights, net.offset), gradient):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, weights[at] = weights[at], weights[at] + 1e-5
        high, weights[at] = loss(), before - 1e-5
        low, weights[at] = loss(), before
        assert (high - low) / 2e-5 == pytest.approx(g[at], rel=1e-2)
    rows = [(i, prose(i, 60) + (" ### *** $$$ " + prose(i, 3) if i % 3 == 0 else "")) for i in range(300)]
    df = spark.createDataFrame(rows + [(900, None)], "doc_id bigint, text string")
    marked = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id bigint, quality int")
    net = quality_net.learn_quality(df, marked, F.col("doc_id") < 200)
    got = by_id(quality_net.quality_scores(df, net))
    assert np.mean([got[i]["predicted"] == int(i % 3 > 0) for i in range(200, 300)]) > 0.95 and 0 <= got[900]["score"] <= 1
    assert quality_net.quality_scores(no_docs, quality_net.learn_quality(no_docs, marked, F.lit(True))).count() == 0


def test_contained_items_match_brute_force(spark, docs, no_docs):
    items = [(1, prose(1, 40)), (2, prose(70, 30)), (3, "short"), (4, None), (5, " "), (6, prose(5, 20000)[5000:5400].partition(" ")[2]),
             (7, prose(1, 40) + " " + prose(71, 5)), (8, prose(1, 20) + " " + prose(72, 30)), (None, prose(1, 40))]
    held = {(d, i) for d, t in odd_texts() for i, x in items if d is not None and i is not None and x and x.strip() and t and t.strip()
            and len(shingle_counts(x).keys() & shingle_counts(t).keys()) >= 0.8 * len(shingle_counts(x))}
    df = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contained_items(docs, df)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == held and (8, 1) in held
    assert decontamination.contained_items(no_docs, df).count() == 0 == decontamination.contained_items(docs, df.where("false")).count()


def test_url_parts_rules_and_reputation(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    cases = [
        ("http://WWW.Example.NET/en/1?q#z", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://a.net/x", "a.net", "/x", "net/", "block"), ("https://a.net", "a.net", "", None, "allow"),
        ("http://planet/en/", "planet", "/en/", None, "allow"), ("x?u=http://b.net/p#f", "b.net", "/p", "net/", "block"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://bad.com/1", "bad.com", "/1", None, "block"),
        ("http://new.com/1", "new.com", "/1", None, "allow"), ("http://once.com/1", "once.com", "/1", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id bigint, url string")
    outcomes = spark.createDataFrame([("bad.com", True)] * 40 + [("good.com", False)] * 60 + [("once.com", True), ("good.com", None)],
                                     "host string, bad boolean")
    got = by_id(url_reputation.judge_urls(pages, outcomes, rules), "page_id")
    for i, case in enumerate(cases):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == case[1:], case
    assert url_reputation.judge_urls(pages, outcomes.where("false"), {}).where("verdict = 'block'").count() == 0


def test_registered_domains(spark):
    cases = {
        "www.shop.example.co.uk": ("co.uk", "example.co.uk"), "a.b.com.br": ("com.br", "b.com.br"), "x.example.com": ("com", "example.com"),
        "www.example.de": ("de", "example.de"), "example.co": ("co", "example.co"), "co.uk": ("co.uk", "co.uk"), "planet": ("planet", "planet"),
        "": ("", ""), "a.xy.de": ("de", "xy.de"),
    }
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    got = hosts.select("host", url_reputation.url_suffix(F.col("host")), url_reputation.url_domain(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def test_hosts_without_labels_are_judged_by_the_nearest_level_with_some(spark):
    outcomes = [(f"h{i % 4}.bad.com", True) for i in range(80)] + [(f"h{i % 4}.d{i % 7}.com", i % 20 == 0) for i in range(300)]
    outcomes += [(f"h{i % 4}.d{i % 9}.junk", True) for i in range(200)]
    expected = {"new.bad.com": "block", "new.d1.com": "allow", "new.com": "allow", "new.other.junk": "block", "new.org": "allow"}
    pages = spark.createDataFrame([(i, f"http://{host}/1") for i, host in enumerate(expected)], "page_id bigint, url string")
    got = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, bad boolean"), {}).collect()
    assert {r["host"]: r["verdict"] for r in got} == expected


def test_pipeline(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    kept = {i for r in packed for i in r["doc_ids"]}
    assert len(docs.columns) == 5 and 0.5 * docs.count() < len(kept) < docs.count()
    assert all(0 < len(r["ids"]) <= 1024 for r in packed)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/sf0.001").columns == docs.columns
