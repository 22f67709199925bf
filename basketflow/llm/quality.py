"""Quality rules whose limits follow from the corpus instead of being fixed.

Documents first pass two base rules: enough words, and not mostly repeated ones. For those
that do, several measures are summed up per language and source in quantile sketches:
counts over logarithmic buckets, about 2% wide. Such sketches merge by adding counts, so a
source with few documents borrows the sketch of its language, or that of the whole corpus.
A document is kept if every measure lies within the fences of its group: the quartiles,
widened by a multiple of their distance. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.words import GAP_CHARS, GAP_PATTERN
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Each measure with the least distance between its quartiles that the fences assume.
MEASURES = {"word_length": 0.3, "symbols": 0.05, "duplicate_lines": 0.1, "repeats": 0.1, "capitals": 0.05}
FENCE = 3.0
MIN_GROUP = 100
_WIDTH, _SHIFT = 0.02, 0.001


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` (the inside of a pattern's brackets) a text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where Spark repeats the expression."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text.

    A window's hash and position share one number, the position in the low bits; sorted,
    equal windows are neighbours.
    """
    def count(v: Column) -> Column:
        window = lambda x, i: F.xxhash64(x, F.get(v["words"], i + 1), F.get(v["words"], i + 2))
        codes = F.transform(v["words"], lambda x, i: window(x, i).bitwiseAND(v["high"]).bitwiseOR(i.cast("bigint")))

        def covered(s: Column) -> Column:
            same = lambda x, i: x.bitwiseAND(v["high"]) == F.get(s, i).bitwiseAND(v["high"])
            twice = F.filter(s, lambda x, i: same(x, i + 1) | same(x, i - 1))
            at = F.transform(twice, lambda x: x.bitwiseAND(F.bitwise_not(v["high"])))
            return _let(at, lambda p: F.size(F.array_distinct(F.concat(p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2)))))

        return _let(F.sort_array(F.slice(codes, 1, F.size(v["words"]) - 2)), covered)

    bits = F.length(F.bin(F.size(words).cast("bigint")))
    high = -F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
    return F.when(F.size(words) > 3, _let(F.struct(words.alias("words"), high.alias("high")), count)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Adds word, symbol and repetition counts and ``base_failed`` to documents."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(GAP_CHARS))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, GAP_PATTERN)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(GAP_CHARS))) > 0)
    counts = {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _count(text, SYMBOLS), "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(F.col("_words")), "n_capitals": _count(text, "A-Z"), "n_lines": F.size(lines),
    }
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.drop(*counts, "base_failed").withColumn("_words", words)
        .withColumns({k: v.cast("bigint") for k, v in counts.items()}).drop("_words").withColumn("base_failed", failed)
    )


def _measures() -> Column:
    """The values of MEASURES of one document, in order."""
    words = F.greatest("n_words", F.lit(1))
    return F.array(
        F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.col("n_repeat_words") / words, F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    )


def fences(measured: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per language and source the arrays ``low`` and ``high`` of limits for MEASURES."""
    bucket = F.round(F.log(F.col("value") + _SHIFT) / _WIDTH).cast("int")
    sketches = reliable_checkpoint(
        measured.filter("not base_failed").select("lang", "source", F.posexplode(_measures()).alias("measure", "value"))
        .groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    )
    groups = sketches.select("lang", "source").distinct()
    levels = []
    for level, keys in enumerate((["lang", "source"], ["lang"], [])):
        merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys, "measure")
        share = F.sum("n").over(group.orderBy("bucket")) / F.sum("n").over(group)
        value = F.exp(F.col("bucket") * _WIDTH) - _SHIFT
        quartile = lambda q: F.min(F.when(F.col("share") >= q, value))
        spread = F.greatest(F.col("q3") - F.col("q1"), F.get(F.array(*map(F.lit, MEASURES.values())), F.col("measure"))) * FENCE
        limits = merged.withColumn("share", share).groupBy(*keys, "measure").agg(
            quartile(0.25).alias("q1"), quartile(0.75).alias("q3"), F.sum("n").alias("size")
        ).select(*keys, "measure", "size", (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
        row = limits.groupBy(*keys).agg(
            F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("measure", "low", "high"))).alias("limits")
        ).withColumnsRenamed({k: f"_{k}" for k in keys})
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        joined = groups.join(row, same) if keys else groups.join(F.broadcast(row))
        enough = F.lit(level == 2) | (F.col("size") >= min_group)
        levels.append(joined.filter(enough).select("lang", "source", F.lit(level).alias("level"), "limits"))
    finest = levels[0].unionByName(levels[1]).unionByName(levels[2]).groupBy("lang", "source").agg(F.min_by("limits", "level").alias("limits"))
    return finest.select("lang", "source", "limits.low", "limits.high")


def judge(measured: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Adds ``kept`` to documents that ``measure`` has measured.

    False where a base rule fails or a measure lies outside the fences of the document's
    language and source. A NULL language or source is a group like any other; a NULL text
    has no words and fails. Repeated rows are judged alike. An empty table stays empty.
    """
    limits = fences(measured, min_group).withColumnsRenamed({"lang": "_lang", "source": "_source", "low": "_low", "high": "_high"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = F.forall(
        F.arrays_zip(_measures().alias("x"), F.col("_low").alias("low"), F.col("_high").alias("high")),
        lambda m: m["x"].between(m["low"], m["high"]),
    )
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(
        *measured.columns, "kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of all documents and whether the adaptive rules keep them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    verdicts = judge(reliable_checkpoint(measure(docs).drop("text")))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
