import random
from collections import Counter

from barwise.llm.spelling_variants import letter_runs, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_variants_equal_brute_force(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abé", k=r.randint(3, 8))) for _ in range(150)]
    long = "".join(r.choices("abcdefgh", k=90))
    words += [long, long[:70] + "x" + long[70:], long[:20] + long[21:], "x" + long, long[:-1], "aaaaaa", "aaaaaaa", "aaaaa"]
    counts = Counter({w: r.choice([1, 2, 3, 10, 11, 60, 300]) for w in words})
    rows = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9, "word string, n int")
    got = {tuple(x) for x in spelling_variants(rows.repartition(3), min_length=4, min_count=2).collect()}
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 4}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values())


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été À-b×c don't"), (2, None), (3, " 12 ")], "doc_id long, text string")
    assert sorted(r["word"] for r in letter_runs(docs).collect()) == sorted(["Été", "À", "b×c", "don", "t"])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
