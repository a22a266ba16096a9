import os
import random

import pytest

# Python workers import the package from here as well.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, key string, part double"


def made_up_texts() -> list[str | None]:
    """Texts of random words with copies, shared passages and odd cases."""
    r = random.Random(3)
    word = lambda: "".join(r.choices("aeinorst", k=r.randint(1, 7)))
    text = lambda n: " ".join(word() + r.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))
    passage, base = text(40), text(120)
    near = base.split(" ")
    near[60] = "changed"
    texts = [None, "", " \n\t ", "one", "One two", "ä" * 300, "aaaa " * 400, "tab\there\x0bthere\x1cx y", base, base,
             " ".join(near), base + " more", text(30) + passage + text(30), text(9) + passage, passage, "<|endoftext|> a's b",
             "Don't!! it's 12,5 × naïve é 你好 <|", text(12_000), "*** $$$ ### " * 20, "x | " * 30]
    return texts + [text(r.randint(1, 200)) for _ in range(40)]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with columns whose names clash with those of the operators."""
    rows = [(k, t, ["en", None][k % 7 == 0], ["a", "b", None][k % 3], None, k, "k", 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
