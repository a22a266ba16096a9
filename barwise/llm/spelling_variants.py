"""Grouping of spelling variants: words one letter apart, found by walking a trie in joins.

The trie of all words is a table of edges.  A state is a word, a position in it, a node of
the trie and whether a letter has been changed already.  All states move down one level with
one join; those that reach the end of another word after one change are its neighbours.

A word starts half-way down its own path, so that only changes in its second half are
looked for, where the trie has few branches.  Changes in the first half are found in the
same way among the reversed words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared_files import new_folder, stored

# Marks the end of every word; it can't be part of one.
END = "\n"
# Edges hold one letter down to this depth.  Below it they grow, so that very long words need few levels.
SINGLE = 32
LETTERS = "[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, lower-cased in A-Z only: columns doc_id and word."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(
        F.translate("run", upper, upper.lower())).alias("word"))


def _levels(longest: int) -> list[int]:
    """The depths of the trie's nodes for words of at most so many letters."""
    depths = list(range(min(SINGLE, longest + 1) + 1))
    while depths[-1] < longest + 1:
        depths.append(depths[-1] * 3 // 2)
    return depths


def _node(word: str, depth: Column) -> Column:
    return F.xxhash64("turned", depth, F.substring(word, F.lit(1), depth))


def _neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that are one inserted, deleted or replaced letter apart."""
    longest = words.agg(F.max(F.length("word"))).first()[0]
    if longest is None:
        return words.select("word", F.col("word").alias("near"))
    depths = _levels(longest)
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(a).alias("depth"), F.lit(b).alias("below"))
                       for k, (a, b) in enumerate(zip(depths, depths[1:]))])
    both = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")).select(
        "turned", F.concat(F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")), F.lit(END)).alias("word"))
    size = F.length("word")
    # The last depth at which a word may leave the path to its own middle unchanged.
    middle = F.when(F.col("turned"), F.floor(size / 2)).otherwise(F.floor((size - 1) / 2))

    # Every word gives the edges that its neighbours may need: those from just above its middle.
    steps = both.select("turned", "word", size.alias("size"), middle.alias("middle")).select("turned", "word", F.explode(
        F.filter(levels, lambda x: (x["below"] >= F.col("middle")) & (x["depth"] < F.col("size")))).alias("at"))
    edges = steps.select(
        F.col("at.level").alias("level"), _node("word", F.col("at.depth")).alias("node"),
        F.substring("word", F.col("at.depth") + 1, F.col("at.below") - F.col("at.depth")).alias("label"),
        _node("word", F.col("at.below")).alias("child"), F.substring("word", F.col("at.below") + 1, F.lit(1)).alias("next"),
        F.when(F.col("at.below") >= size, F.col("word")).alias("near"))
    folder = new_folder(words.sparkSession, "trie")
    # A node has at most as many next letters as the alphabet, so the sets stay small.
    edges = edges.groupBy("level", "node", "label", "child").agg(F.collect_set("next").alias("next"), F.max("near").alias("near"))
    edges.write.partitionBy("level").parquet(folder)
    edges = words.sparkSession.read.schema(edges.schema).parquet(folder)
    starts = stored(both.withColumn("middle", middle), "starts")

    states, found = None, []
    lowest = starts.agg(F.min("middle")).first()[0]
    for level, (depth, below) in enumerate(zip(depths, depths[1:])):
        if below <= lowest:
            continue
        width = below - depth
        here = edges.where(F.col("level") == level).drop("level")
        # Words that start here join those still unchanged on their own path.
        fresh = starts.where((F.col("middle") < below) & (size > depth)).select(
            "turned", "word", _node("word", F.lit(depth)).alias("node"))
        own = F.substring("word", depth + 1, width)
        tried = fresh.join(here, "node").where(F.col("label") != own)
        # The word has one letter more here than the edge, as many, or one less.
        taken = F.filter(F.array(*[F.length("label") + k for k in (-1, 0, 1)]), lambda n: F.levenshtein(
            F.col("label"), F.substring("word", F.lit(depth + 1), n)) == 1)
        moved = tried.select("turned", "word", "child", "next", "near", F.explode(taken).alias("n")).select(
            "turned", "word", "child", "next", "near", (F.lit(depth) + F.col("n")).alias("position"))
        if states is not None:
            ahead = F.substring("word", F.col("position") + 1, F.lit(width))
            moved = moved.unionByName(states.withColumn("label", ahead).join(here, ["node", "label"]).select(
                "turned", "word", "child", "next", "near", (F.col("position") + F.length("label")).alias("position")))
        # A state goes on only if the trie does so with the word's next letter.
        goes_on = F.when(F.col("near").isNotNull(), F.col("position") == size).otherwise(
            F.array_contains("next", F.substring("word", F.col("position") + 1, F.lit(1))))
        moved = stored(moved.where(goes_on).select("turned", "word", "position", F.col("child").alias("node"), "near"), "states")
        found.append(moved.where("near IS NOT NULL").select("turned", "word", "near"))
        states = moved.where("near IS NULL").drop("near")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    bare = lambda c: F.rtrim(F.col(c), F.lit(END))
    plain = lambda c: F.when(F.col("turned"), F.reverse(bare(c))).otherwise(bare(c))
    return pairs.select(plain("word").alias("word"), plain("near").alias("near")).distinct()


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Each common word with the form that it is probably a misspelling of.

    ``words`` has a row per occurrence with a column ``word``.  Words have at least
    ``min_length`` letters and ``min_count`` occurrences; nulls don't count.  Two words are
    near if one inserted, deleted or replaced letter turns one into the other.  Returns word,
    ``form`` (its most frequent near word, on a tie the first in code-point order, if that is
    ``times`` as frequent; else null), ``root`` (where forms lead in the end, or the word
    itself), ``n``, ``n_near`` and ``form_n``.
    """
    counts = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count), "words")
    pairs = stored(_neighbours(counts.select("word")), "near-words")
    near = pairs.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.order")
    known = form_n >= times * F.col("n")
    forms = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best.form")).alias("form"),
        F.when(known, form_n).alias("form_n")), "forms")
    # Forms get more frequent by a factor each time, so a few doublings reach every root.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = stored(links.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        links = longer.select("word", "root")
        if longer.where("beyond IS NOT NULL").isEmpty():
            break
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
