"""Quality rules whose thresholds follow each language and source.

Every document gets a few measures.  Mergeable quantile sketches of them, one per
language and source, give the usual range there, and a document far outside it is
refused.  A fixed base rule refuses texts that are too short or mostly repetition.
Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared_files import stored

SPACE = r"[\x20\x09-\x0D]+"
# Measures with the least distance from the upper quartile at which one counts as unusual.
MEASURES = {"symbols": 0.02, "capitals": 0.15, "repeated_lines": 0.4, "repeated_words": 0.15, "stutter": 0.1}
FENCE = 3.0
MIN_WORDS = 10
_GROUP = ["lang", "source"]


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    def covered(starts: Column) -> Column:
        return _total(F.transform(starts, lambda p, i: F.least(
            F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width))).cast("long")))

    def repeated(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (i > 0) & (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), F.lit(False))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(starts, lambda x: x["i"])), covered))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))

    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), repeated)))


def _measures(text: Column) -> Column:
    """All counts and measures of a text as one struct."""
    def removed(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            removed(r"[#*$%&|<>]").alias("n_symbols"),
            removed(r"\p{Lu}").alias("n_capitals"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))
                ).alias("lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))).alias("n_stutter"))

    return let(F.array_remove(F.split(text, SPACE), ""), of)


def measured(docs: DataFrame) -> DataFrame:
    """The documents with their counts, the base rule's verdict and the measures."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    m = F.col("measures")
    return (docs.withColumn("measures", _measures(F.coalesce(F.col("text"), F.lit(""))))
            .withColumns({c: m[c] for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")}
                         | {"n_dup_lines": (m["lines"]["all"] - m["lines"]["distinct"]).cast("long")})
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("measures", F.struct(
                share("n_symbols", "word_chars").alias("symbols"),
                share("measures.n_capitals", "word_chars").alias("capitals"),
                share("n_dup_lines", "measures.lines.all").alias("repeated_lines"),
                share("n_repeat_words", "n_words").alias("repeated_words"),
                share("measures.n_stutter", "n_words").alias("stutter"))))


def thresholds(measures: DataFrame) -> DataFrame:
    """Per language and source, the highest value of each measure that is still usual.

    That is the upper quartile plus three times the distance between the quartiles, or
    plus the measure's least distance where most documents are alike.
    """
    sketched = measures.groupBy(*_GROUP).agg(*(
        F.kll_sketch_agg_double(F.col("measures")[m]).alias(m) for m in MEASURES))

    def fence(m: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(FENCE * (high - low), F.lit(MEASURES[m]))

    return sketched.select(*_GROUP, F.struct(*(fence(m).alias(m) for m in MEASURES)).alias("fences"))


def judge(rows: DataFrame) -> DataFrame:
    """Measured rows with ``kept``: whether they pass the base rule and the thresholds.

    The rows are read twice, so pass them stored.  Rows with a null language or source
    form groups of their own.
    """
    # Written first: its size then tells the planner how to join it.
    limits = stored(thresholds(rows).select(*(F.col(c).alias(f"of_{c}") for c in _GROUP), "fences"), "thresholds")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in _GROUP]
    kept = ~F.col("base_failed")
    for m in MEASURES:
        kept &= F.col("measures")[m] <= F.col("fences")[m]
    return rows.join(limits, same, "left").withColumn("kept", kept).drop(
        "measures", "fences", *(f"of_{c}" for c in _GROUP))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, the counts, base_failed and kept.

    A null or empty text has no words and fails the base rule.  Repeated rows are judged
    alike, other columns are ignored, and an empty table gives no rows.
    """
    rows = measured(docs.select("doc_id", "text", "lang", "source")).drop("text")
    return judge(stored(rows, "measures")).drop("lang", "source")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    rows = measured(docs.select(F.struct("*").alias("row"), "text", "lang", "source")).drop("text")
    return judge(stored(rows, "measured-documents")).where("kept").select("row.*")
