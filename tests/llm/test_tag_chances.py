"""Chances of toxic words, compared with a sum over every way to tag a short sentence."""

from itertools import product

import numpy as np

from barwise.llm.toxic_spans import forward_backward


def test_marginals_equal_the_sum_over_all_taggings():
    random = np.random.default_rng(3)
    lengths = np.array([1, 2, 5, 7])
    odds, links = random.normal(0, 2, (len(lengths), 7)), random.normal(0, 1.5, (2, 2))
    odds[np.arange(7) >= lengths[:, None]] = 0
    found = 1 / (1 + np.exp(-sum(forward_backward(odds, lengths, links))))
    for row, n in enumerate(lengths):
        tags = np.array(list(product((0, 1), repeat=int(n))))
        weight = np.exp(tags @ odds[row, :n] + links[tags[:, :-1], tags[:, 1:]].sum(axis=1))
        np.testing.assert_allclose(found[row, :n], weight @ tags / weight.sum(), rtol=1e-9)
