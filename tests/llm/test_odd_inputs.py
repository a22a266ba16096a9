"""Inputs that once broke an operator, or that only large corpora have."""

import math
import time

import numpy as np
import pytest

from barwise.llm import main_text, near_duplicates, ngram_model, quality_model


@pytest.mark.parametrize("texts", [[b""], [b"a"], [b"ab"], [b"abc"], [b"", b"x", b"", b"yz"], [b" ", b"a b"]])
def test_quality_of_very_short_texts(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    labels = np.arange(len(texts)) % 2
    weights, bias = quality_model.train(data, offsets, labels)
    odds = quality_model.log_odds(data, offsets, weights, bias)
    assert np.isfinite(odds).all() and len(odds) == len(texts)
    assert all(o == bias for o, t in zip(odds, texts) if not t)


def test_quality_score_is_a_softmax_over_an_average():
    """Scoring sums one number per feature; here whole vectors are averaged and the classes compared."""
    texts = [b"good words here", b"bad bad stuff", b"more good words"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    random = np.random.default_rng(1)
    vectors, weights, bias = random.standard_normal((quality_model.BUCKETS, 3)), random.standard_normal((3, 2)), np.array([0.2, 0.5])
    odds = quality_model.log_odds(data, offsets, vectors @ (weights[:, 1] - weights[:, 0]), bias[1] - bias[0])
    for k, text in enumerate(texts):
        own = np.concatenate([b for b, _ in quality_model.features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))])
        chances = np.exp(vectors[own].mean(axis=0) @ weights + bias)
        assert 1 / (1 + math.exp(-odds[k])) == pytest.approx(chances[1] / chances.sum())


def test_likelihood_of_repetitive_texts_is_finite(spark):
    texts = ["a b " * 50, "a b " * 50, "a a a a", "b", "", None, "c a b", "zzz"] + ["x y z " * k for k in range(1, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for order in (2, 3):
        rows = ngram_model.score_texts(docs, docs["doc_id"] % 3 != 0, order).collect()
        assert len(rows) == len(texts) and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)


def test_counts_beyond_32_bits():
    key, three = np.array([[5, 5, 9]], np.uint32), np.array([[3_000_000_000] * 2 + [1]], np.uint32)
    keys, counts, _ = ngram_model.summed([key], [three])
    assert keys.tolist() == [[5, 9]] and counts.tolist() == [[6_000_000_000, 1]]
    assert ngram_model._unsqueezed(ngram_model._squeezed(counts), 1).tolist() == counts.tolist()


def test_text_at_the_end_of_an_unfinished_page():
    assert main_text.PageNodes("<p>Fish &amp; chips at AT&T").nodes[-1].text == "Fish & chips at AT&T"
    assert main_text.PageNodes("<p>a &lt; b &am").nodes[-1].text == "a < b &am"


@pytest.mark.parametrize("part", ["<form>", "<form></ul></p>", "<select><div>", "<main></select>"])
def test_deep_nesting_takes_time_in_proportion(part):
    start = time.process_time()
    main_text.PageNodes(part * 20_000 + "x")
    assert time.process_time() - start < 4


def test_large_buckets_equal_all_pairs(spark, monkeypatch):
    """Buckets of many blocks: near copies of one text, some of which are only near each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for k in range(40):
        words = list(base)
        for change in range(k // 8):
            words[(7 * change + k) % 60] = f"x{k % 3}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sets = [{tuple(t.split()[i:i + 3]) for i in range(58)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 70 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 3, 70).collect()}
    assert found == dict(enumerate(root)) and len(set(root)) > 1
