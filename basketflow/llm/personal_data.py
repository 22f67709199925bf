"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find well-formed spans. Wider patterns for each kind propose more, overlapping
ones: numbers in other notations, written-out addresses and addresses with an unusual domain.
Boosted trees judge these by their format and by the text before them, and those above a
calibrated probability join the strict spans. The trees learn from the strict spans of the
same corpus, rewritten in other notations, and from numbers known to be harmless.

All steps are column expressions: spans are marked in the text by patterns, and the trained
trees become nested conditions. Every span is ``(kind, start, end)`` in code points.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.trees import Trees
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Runs that a pattern may only enter at their start keep the search linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Numbers whose digits are joined by single spaces or hyphens; other separators are cut first.
CARD, CARD_BREAK = r"[0-9][\x20\-0-9]*", r"(?<![0-9])[\x20-]|[\x20-](?![0-9])"
_LOCAL, _HOST = r"[\p{L}\p{N}._%+-]", r"[\p{L}\p{M}\p{N}-]"
_AT, _DOT = (rf"(?:\x20?[(\[{{]\x20?{word}\x20?[)\]}}]\x20?|\x20{word}\x20{sign})" for word, sign in (("(?i:at)", ""), ("(?i:dot)", r"|\.")))
#: Wide patterns by kind, several where one match could swallow another.
PROPOSED = (
    ("email", rf"(?<!{_LOCAL}){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)*"),
    ("email", rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_HOST}++(?:{_DOT}{_HOST}++)+"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}(?:\x20?[\[(]?\.[\])]?\x20?[0-9]{1,3}){3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9](?:[\x20.\/-]{0,3}[0-9]){13,18}(?![0-9])"),
    ("phone", r"(?<![0-9A-Za-z])[(+]?[0-9][0-9\x20().\/-]{5,28}[0-9](?![0-9A-Za-z])"),
    ("phone", r"(?<![0-9A-Za-z])[0-9][0-9.\/-]{5,18}[0-9](?![0-9A-Za-z])"),
    ("phone", r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.\/-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])"),
    ("phone", r"(?<![0-9A-Za-z])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9A-Za-z])"),
)
#: Other notations of a strict span, by kind: a pattern and what replaces it.
NOTATIONS = (
    ("email", "@", " at "), ("email", "@", "(at)"), ("email", r"(@[^.]+)\..*", "$1"), ("email", "@", "@ü"),
    ("ip", r"\.", "[.]"), ("card", r"[\x20-]?([0-9]{4})(?=[0-9\x20-])", "$1."),
    ("phone", r"^\+", ""), ("phone", r"^\+[0-9]{1,3}[\x20.-]*", ""), ("phone", r"^.*?([0-9]{3,4}[\x20.-]?[0-9]{4})$", "$1"),
)
#: Dates, years, amounts and book numbers.
HARMLESS = (
    r"^(?:[0-9]{4}([.\/-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([.\/-])[0-9]{1,2}\2[0-9]{4})(?:[\x20-]+[0-9.\/-]+)?$"
    r"|^(?:1[5-9]|20)[0-9]{2}[\x20\/-]+(?:1[5-9]|20)[0-9]{2}$|^[0-9]{1,3}(?:\.[0-9]{3})+$|^97[89][\x20-]"
)
NUMBERED = r"(?:\b(?:id|no|nr|version|page|isbn|order|total|invoice|item)|#)[.:#\x20]*$"
CONTEXT = 24
TRAINING_SPANS = 20_000
_MARK, _OTHER = "\ue000", "\ue001"
_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """The spans of a pattern, from left to right, with the text just before each."""
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, _OTHER), f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        return F.struct(
            end.alias("at"), (~state["inside"]).alias("inside"), F.right(part, F.lit(CONTEXT)).alias("before"),
            F.when(state["inside"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(F.size(parts) > 1, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _strict(text: Column) -> Column:
    """All spans that the strict rules accept, by kind."""
    count = lambda s: F.length(_digits(s["value"]))
    octets = lambda s: F.forall(F.split(s["value"], r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3) & (F.right(x, F.lit(3)).cast("int") <= 255))
    joined = F.regexp_replace(text, CARD_BREAK, "\n")
    card = F.when(text.rlike(r"[0-9][\x20\-0-9]{12}"), _matches(joined, CARD, "card")).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return F.concat(
        _matches(text, EMAIL, "email"), F.filter(_matches(text, IP, "ip"), octets),
        F.filter(card, lambda s: count(s).between(14, 19) & _luhn(_digits(s["value"]))),
        F.filter(_matches(text, PHONE, "phone"), lambda s: count(s).between(10, 15)),
    )


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, "[^0-9]+"), lambda x: (F.length(x) < 4) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255))


def _features(span: Column) -> Column:
    """Kind, format and context of a proposed span, but for the leading plus that the strict
    rule asks for: numbers without one are what the trees are to find."""
    value, before = span["value"], F.lower(span["before"])
    number = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return F.array(
        F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("double"),
        number("[0-9]"), number(r"[0-9]+"), number(r"\."), number(r"[()]"), number("-"), number("/"),
        _luhn(_digits(value)).cast("double"), _octets(value).cast("double"), value.rlike(HARMLESS).cast("double"),
        before.rlike(r"(?:tel|phone|mobile|call|fax|card|visa|iban|account|mail|contact|write)[^0-9]{0,12}$").cast("double"),
        before.rlike(NUMBERED).cast("double"),
        number(r"(?i)[(\[{]\x20?at\b|\x20dot\x20|[(\[{]\x20?dot\b"), number(r"@.*\p{L}"),
    )


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _proposals(text: Column) -> Column:
    """The spans that any wide pattern proposes; they may overlap."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = F.array_distinct(F.concat(*(F.when(text.rlike(p), _matches(text, p, kind)).otherwise(none) for kind, p in PROPOSED)))
    size = lambda s: F.length(_digits(s["value"]))
    return F.when(text.rlike("[0-9@]|(?i:dot)|(?i:at[)\\]}])|\x20(?i:at)\x20"), F.filter(found, lambda s: (s["kind"] != "phone") | size(s).between(7, 15))).otherwise(none)


def _harmless(span: Column) -> Column:
    """Whether a proposed span is known not to be personal data of its kind."""
    value = span["value"]
    return (
        F.when(span["kind"] == "card", ~_luhn(_digits(value))).when(span["kind"] == "ip", ~_octets(value))
        .when(span["kind"] == "phone", value.rlike(HARMLESS) | F.lower(span["before"]).rlike(NUMBERED))
        .otherwise(~value.rlike(r"@.*\p{L}|(?i)[(\[{]\x20?at\b|\x20dot\x20|[(\[{]\x20?dot\b"))
    )


def _harmless_texts(n: int = 300, seed: int = 4) -> list[tuple[str]]:
    """Made-up texts with numbers and phrases that only look like personal data."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    made = (
        lambda: f"on {rng.randrange(1900, 2100)}-{rng.randrange(10, 13)}-{rng.randrange(10, 31)}", lambda: f"on {rng.randrange(10, 31)}.{rng.randrange(10, 13)}.{rng.randrange(1900, 2100)}",
        lambda: f"in {rng.randrange(1900, 2000)}-{rng.randrange(2000, 2100)}", lambda: f"of {rng.randrange(1, 999)}.{digits(3)}.{digits(3)}",
        lambda: f"order {digits(rng.randrange(7, 16))}", lambda: f"invoice no. {digits(4)}-{digits(4)}", lambda: f"ISBN 978-3-16-{digits(6)}-{digits(1)}",
        lambda: f"version {digits(1)}.{rng.randrange(256, 999)}.{digits(2)}.{digits(1)}", lambda: f"code {digits(16)}",
        lambda: "look at example.com", lambda: f"pears {digits(1)}@{digits(1)}.{digits(2)}",
    )
    return [(f"{make()} of",) for _ in range(n) for make in made]


def train_judge(docs: DataFrame, spans: int = TRAINING_SPANS, precision: float = 0.98) -> tuple[Trees, float]:
    """Trees that tell personal data from other proposals, and the probability to ask for.

    Strict spans, rewritten in other notations, are the examples of personal data. Proposals
    known to be harmless, of the corpus and made up, are the counter-examples. All others are
    unsettled and teach nothing. At most ``spans`` strict and as many harmless spans, chosen by
    hash, are used; a fifth is held out and sets the threshold: the lowest probability at which
    ``precision`` of the spans above it are right. If there is none, no span passes.
    """
    text, span = F.col("text"), F.col("span")
    settled = lambda strict, proposed: F.concat(
        F.transform(strict, lambda s: F.struct(s.alias("span"), F.lit(1.0).alias("label"))),
        F.transform(
            F.filter(proposed, lambda s: _harmless(s) & ~F.exists(strict, lambda x: _overlaps(x, s))),
            lambda s: F.struct(s.alias("span"), F.lit(0.0).alias("label")),
        ),
    )
    found = reliable_checkpoint(
        docs.filter(text.rlike("[0-9@]")).select(_strict(text).alias("strict"), _proposals(text).alias("proposed"))
        .select(F.inline(settled(F.col("strict"), F.col("proposed")))).withColumn("key", F.xxhash64("span"))
    )
    some = lambda label: found.filter(F.col("label") == label).orderBy("key").limit(spans)
    notations = F.array(*(
        F.when(span["kind"] == kind, F.regexp_replace(span["value"], pattern, new)) for kind, pattern, new in NOTATIONS
    ))
    rewritten = (
        some(1.0).select("key", span["kind"].alias("kind"), span["before"].alias("before"), F.explode(F.array_compact(notations)).alias("value"))
        .select("key", "kind", F.length("before").alias("start"), F.concat("before", "value").alias("text"))
        .select("key", "kind", "start", F.length("text").alias("end"), F.explode(_proposals(text)).alias("span"))
        .filter((span["kind"] == F.col("kind")) & (span["start"] == F.col("start")) & (span["end"] == F.col("end")))
    )
    made_up = docs.sparkSession.createDataFrame(_harmless_texts(), "text string").select(F.explode(_proposals(text)).alias("span"))
    made_up = made_up.filter(_harmless(span)).withColumn("key", F.xxhash64("span"))
    rows = reliable_checkpoint(
        rewritten.select("key", "span", F.lit(1.0).alias("label"))
        .unionByName(some(0.0)).unionByName(made_up.withColumn("label", F.lit(0.0)))
        .select("key", "label", _features(span).alias("features")).orderBy("key", "label", "features")
    )
    held_out = F.pmod("key", F.lit(5)) == 0
    trees = Trees.fit(rows.filter(~held_out))
    scored = rows.filter(held_out).groupBy(trees.column(F.col("features")).alias("p")).agg(F.sum("label"), F.count("label"))
    threshold, right, total = 2.0, 0.0, 0
    for p, good, n in sorted(map(tuple, scored.collect()), reverse=True):
        right, total = right + good, total + n
        if right >= precision * total and p > 0.5:
            threshold = p
    return trees, threshold


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"),
        F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("text"),
    ))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")


def find_personal_data(docs: DataFrame, trees: Trees, threshold: float) -> DataFrame:
    """Adds the array columns ``strict_spans`` and ``added_spans`` to documents.

    Strict spans always stay. Added ones are proposals that the trees give at least
    ``threshold`` and that overlap no strict span. Of overlapping proposals the most probable
    stays, and of about equally probable ones the longest. Spans hold ``kind, start, end, value``
    and the text ``before``. NULL and empty texts have none; repeated rows get equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    free = F.filter("_proposed", lambda s: ~F.exists("strict_spans", lambda x: _overlaps(x, s)))
    judged = F.transform(free, lambda s: F.struct(trees.column(_features(s)).alias("p"), s.alias("span")))
    ranked = F.sort_array(F.transform(
        F.filter(judged, lambda x: x["p"] >= threshold),
        lambda x: F.struct(-F.round(x["p"], 1), x["span"]["start"] - x["span"]["end"], x["span"].alias("span")),
    ))
    chosen = F.aggregate(
        ranked, F.array().cast(f"array<{_SPAN}>"),
        lambda kept, x: F.when(F.exists(kept, lambda k: _overlaps(k, x["span"])), kept).otherwise(F.concat(kept, F.array(x["span"]))),
    )
    return (
        docs.withColumns({"strict_spans": _strict(text), "_proposed": _proposals(text)})
        .withColumn("added_spans", F.when(F.size("_proposed") > 0, chosen).otherwise(F.array().cast(f"array<{_SPAN}>"))).drop("_proposed")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the strict spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, *train_judge(docs)).drop("text")
    count = lambda kind: F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_listed(F.col("strict_spans")), 256).alias("base_sha256"),
        _listed(F.concat("strict_spans", "added_spans")).alias("spans"),
    )
