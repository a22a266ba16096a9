"""Corpus operators against plain computations on small made-up texts."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import benchmark_leaks, main_text, near_duplicates, ngram_model, packing, quality_model
from barwise.llm import quality_rules, repeated_text, token_ids, toxic_spans
from barwise.llm.components import components

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(text, lower=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.fixture(scope="module")
def encoded(texts):
    tokenizer = token_ids.Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_quality_counts(docs, texts):
    found = by_id(quality_rules.quality_verdicts(docs))
    for k, text in enumerate(texts):
        own, windows, hit = words(text, lower=False), defaultdict(list), set()
        for i in range(len(own) - 4):
            windows[tuple(own[i:i + 5])].append(i)
        for places in windows.values():
            if len(places) > 1:
                hit.update(j for i in places for j in range(i, i + 5))
        lines = [x for x in (text or "").split("\n") if words(x)]
        row = found[k]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(hit))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["base_failed"] == (len(own) < 10 or 100 * len(hit) > 20 * len(own))
        assert not (row["kept"] and row["base_failed"])


def test_quality_refuses_symbols_and_keeps_columns(docs):
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 19 not in ids and 8 in ids


def test_token_corpus_round_trip(docs, encoded):
    found, start = by_id(token_ids.read_corpus(token_ids.write_corpus(docs, TOKENIZER, end_id=1))), 0
    for k, ids in enumerate(encoded):
        ids = [*ids, 1]
        assert (found[k]["start"], found[k]["n_tokens"], found[k]["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packing_holds_every_token_once(docs, encoded):
    pieces, sequences, ends = packing.pack(docs, TOKENIZER, window=512).collect(), defaultdict(list), Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = [*encoded[p["doc_id"]], 2]
        assert p["start"] == ends[p["doc_id"]] and p["doc_tokens"] == len(ids)
        assert p["ids_crc32"] == crc(ids[p["start"]:p["start"] + p["length"]])
        ends[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert all(ends[k] == len(ids) + 1 for k, ids in enumerate(encoded))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512


def test_closest_fill_finds_the_best_sum():
    assert packing.closest_fill({7: 2, 5: 1, 3: 4}, 22) in ({7: 2, 5: 1, 3: 1}, {7: 1, 3: 4, 5: 0}, {7: 1, 5: 1, 3: 3})
    assert sum(x * n for x, n in packing.closest_fill({7: 2, 5: 1, 3: 4}, 22).items()) == 22
    assert packing.closest_fill({9: 3}, 8) == {}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    found = by_id(near_duplicates.near_duplicates(docs, width=3, percent=85))
    assert [(found[k]["n_shingles"], found[k]["component_id"]) for k in range(len(sets))] == [
        (len(s), r) for s, r in zip(sets, root)]
    assert root[9] == root[10] == 8


def test_full_sets_stay_out_of_python_batches(spark, capsys):
    same = "a b c d e f g h i j k l m n o p q r s t"
    docs = spark.createDataFrame([(1, same), (2, same + " u"), (3, same + " u v w x"), (4, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    found = near_duplicates._confirmed(pairs, docs, width=3, percent=85)
    # Of 18, 19 and 22 shingles, 18, 18 and 19 are common.
    assert sorted(map(tuple, found.collect())) == [(1, 2), (2, 3)]
    found.explain()
    assert "InArrow" not in capsys.readouterr().out


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 60)], "a long, b long")
    assert {(r["node"], r["root"]) for r in components(links).collect()} == {(k, 0) for k in range(1, 31)} | {(60, 50)}


def test_repeated_strings_match_a_set_of_all(docs, texts):
    found, seen = by_id(repeated_text.without_repeats(docs)), set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        left = bytes(x for x, y in zip(data, gone) if not y)
        assert hashlib.sha256(found[k]["kept"]).digest() == hashlib.sha256(left).digest()
        assert found[k]["n_removed"] == sum(gone) and found[k]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    shorter = by_id(repeated_text.with_shorter_texts(docs))
    assert shorter[0]["text"] is None and shorter[9]["text"] == "" and shorter[5]["text"]


def test_benchmark_windows(spark, docs, texts):
    items = [(1, texts[14]), (22, "one"), (3, None), (4, ""), (1, texts[14]), (None, "two"), (5, texts[30])]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: find("".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = lower(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    found = by_id(benchmark_leaks.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")))
    for k, text in enumerate(texts):
        own, hit, ids = lower(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids |= windows[tuple(own[i:i + size])]
        assert (found[k]["n_words"], found[k]["n_hit"]) == (len(own), len(hit))
        assert found[k]["item_ids"] == sorted(str(x) for x in ids if x is not None)


def test_bigram_probabilities_sum_to_one(docs, texts):
    model = ngram_model.train(docs)
    hashes, _ = ngram_model.token_sequence(*ngram_model_input(texts))
    distinct = np.unique(hashes[hashes != 1])
    for before in [np.uint64(1), hashes[40], np.uint64(12345)]:
        pairs = np.stack([np.full(len(distinct) + 1, before), np.append(distinct, np.uint64(999))], axis=1)
        chance = ngram_model.token_probabilities(model, pairs.ravel(), np.arange(0, 2 * len(pairs) + 1, 2))[1]
        assert chance.sum() == pytest.approx(1, abs=1e-3)


def test_longest_benchmark_matches(spark):
    # Made-up passages: those of two items stand side by side, and one item repeats a word.
    one, two = " ".join(f"a{k}" for k in range(15)), " ".join(f"b{k}" for k in range(12))
    items = spark.createDataFrame([("1", f"x {one} y"), ("2", f"{two} z"), ("3", "c " * 14)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"w {one} {two} w"), (2, "c " * 11), (3, one[:20])], "doc_id long, text string")
    found = by_id(benchmark_leaks.benchmark_matches(docs, items))
    assert [tuple(m) for m in found[1]["matches"]] == [("1", 1, 15), ("2", 16, 12)] and found[1]["longest"] == 15
    assert ("3", 0, 11) in [tuple(m) for m in found[2]["matches"]] and found[2]["longest"] == 11
    assert found[3]["matches"] == [] and found[3]["longest"] == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_equal_plain_counts(spark, order):
    # Made-up texts of few words, so that runs repeat.
    rng = np.random.default_rng(5)
    texts = ["", "a", *(" ".join(rng.choice(list("abcdefgh"), rng.integers(1, 30), p=np.arange(1, 9) / 36)) for _ in range(60))]
    counts = [None] * (order + 1)
    counts[order] = Counter(run for t in texts for w in [["<"] * (order - 1) + t.split() + [">"]]
                            for run in zip(*(w[k:] for k in range(order))))
    for k in range(order, 1, -1):
        counts[k - 1] = Counter(run[1:] for run in counts[k])
    cuts = [None] + [ngram_model.discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]) for c in counts[1:]]

    def chance(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        after = [n for other, n in counts[len(run)].items() if other[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        cut, n = cuts[len(run)], counts[len(run)][run]
        return (n - cut[min(n, 3)] + sum(cut[min(m, 3)] for m in after) * chance(run[1:])) / sum(after)

    docs = spark.createDataFrame(list(enumerate(texts + ["a b new c", "h g f e"])), "doc_id long, text string").repartition(3)
    for row in ngram_model.score_texts(docs, F.col("doc_id") < len(texts), order).join(docs, "doc_id").collect():
        words = ["<"] * (order - 1) + row["text"].split() + [">"]
        expected = sum(np.log10(chance(run)) for run in zip(*(words[k:] for k in range(order))))
        assert row["score"] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("size", [0, 1, 7, 8, 5000])
def test_stored_hashes_are_found(size):
    random = np.random.default_rng(size)
    keys = random.integers(0, 2**64, size, dtype=np.uint64)
    asked = random.permutation(np.concatenate([keys[::2], random.integers(0, 2**64, 500, dtype=np.uint64)]))
    order, arrays = ngram_model.hash_table(keys)
    found, place, length = ngram_model.find_hashes(np.concatenate([np.zeros(0, "<u4"), *arrays]), asked)
    assert length == size
    assert found.tolist() == np.flatnonzero(np.isin(asked, keys)).tolist()
    assert keys[order][place].tolist() == asked[found].tolist()


def test_word_order_beyond_pairs_counts(spark):
    # Made-up texts: both new ones hold only known pairs, one of them in a known order.
    texts = ["a b c", "d b e"] * 20 + ["a b c", "a b e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = by_id(ngram_model.score_texts(docs, F.col("doc_id") < 40))
    assert scores[40]["score"] > scores[41]["score"] + 0.5


def ngram_model_input(texts):
    import pyarrow as pa
    from barwise.llm.text_blocks import text_bytes
    return text_bytes(pa.array(texts, pa.string()))


def test_classifiers_tell_held_out_texts(spark):
    # Made-up texts: every third is shouted junk, every fourth holds an insult.
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for k in range(900):
        own = ["".join(rng.choice(list("aeinorst"), rng.integers(2, 8))) for _ in range(30)]
        junk, toxic = k % 3 == 0, k % 4 == 0
        if toxic:
            own[int(rng.integers(30))] = ["idiots", "morons"][k % 8 == 0]
        rows.append((k, " ".join(w.upper() + "!!" if junk else w for w in own)))
        labels.append((k, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    labels_ = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 5 != 0
    good = by_id(quality_model.quality_scores(docs, labels_, learn))
    bad = by_id(toxic_spans.toxicity(docs, labels_, learn))
    held = range(0, 900, 5)
    assert np.mean([(good[k]["score"] >= 0.3) == bool(labels[k][1]) for k in held]) > 0.97
    assert np.mean([(bad[k]["score"] >= 0.7) == bool(labels[k][2]) for k in held]) > 0.97
    assert 0 < good[-1]["score"] == good[-2]["score"] < 1 and bad[-1]["score"] < 0.1
    span, text = bad[20]["spans"][0], rows[20][1]
    assert text[span["start"]:span["start"] + span["length"]].lower() in ("idiots", "morons")


def test_main_text(spark):
    # A made-up page with an unclosed tag, a character reference and reader comments.
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
            "<article><h1>The title</h1><p><b>First  part &amp; more,\n with words.<p>Second part.</p></article>"
            "<div class='comments'><p>I liked it.</p></div><footer>Imprint</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in main_text.main_texts(rows).collect()}
    assert found[1]["text"] == "The title\nFirst part & more, with words.\nSecond part."
    assert found[1]["n_chars"] == len(found[1]["text"]) and found[2]["text"] == found[3]["text"] == ""


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><meta charset=utf-8><article><p>Some text.</article>", "Some text."),
    ("<title>T</title><p>Some text.", "Some text."),
    ("<head><title>T</title><body><p>Some text.", "Some text."),
    ("<head><title>T</title>Some text.", "Some text."),
    ("<body><svg><path d=''><article><p>Some text.</p></article>", "Some text."),
    ("<body><button>Menu<article><p>Some text.</p><button>Share</button></article>", "Some text."),
    ("<body><div><button>Menu</div>Some text.", "Some text."),
    ("<body><p>Some <a href='/'><svg><path></a> text.</p>", "Some text."),
    ("<body><p>Some text.</p><script>var no = 1;", "Some text."),
    ("<body><svg><template><div>No</div></template><p>Some text.", "Some text."),
    ("<body><noscript><div><p>No</div></noscript><svg><g></g></b><text>No</text></svg><p>Some text.", "Some text."),
    ("<body><p>Let <math><semantics><mi>x</mi><annotation>\\x</annotation></semantics></math> be.", "Let x be."),
])
def test_hidden_elements_end(page, text):
    assert " ".join(node.text for node in main_text.PageNodes(page).nodes if node.text) == text


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items, learn = spark.createDataFrame([], "item_id long, text string"), F.lit(True)
    for frame in (quality_rules.quality_verdicts(no_docs), near_duplicates.near_duplicates(no_docs),
                  repeated_text.without_repeats(no_docs), benchmark_leaks.benchmark_matches(no_docs, items),
                  packing.pack(no_docs, TOKENIZER), token_ids.read_corpus(token_ids.write_corpus(no_docs, TOKENIZER, 1)),
                  ngram_model.score_texts(no_docs, learn), quality_model.quality_scores(no_docs, labels, learn),
                  toxic_spans.toxicity(no_docs, labels, learn)):
        assert frame.count() == 0


def test_no_training_texts(docs, texts):
    scores = by_id(ngram_model.score_texts(docs, F.lit(False)))
    assert len(scores) == len(texts) and all(np.isfinite(r["score"]) for r in scores.values())


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").count() == 0
