"""Personal data in texts: known forms, and identifiers learnt from their context.

Emails, IP addresses, payment cards and phone numbers in their usual forms are
found by pattern and checked (address parts, check digits, digit counts).  They
are the seeds of a bootstrap that finds identifiers in other forms, such as
numbers without a country code:

1. every identifier-like string has lexical patterns: the two words before it,
   and the word on either side;
2. a pattern is as reliable for a kind as the share of its distinct strings that
   are known to be of that kind; it needs ``SUPPORT`` of them;
3. a string of a fitting shape is as sure as its most reliable pattern; strings of
   at least ``CONFIDENCE`` become known, and the patterns are scored again.

Only distinct pairs of string and pattern count, so copies of a document add no
evidence.  Everything runs on built-in functions.

Spans are code points of the text, the end exclusive.  Defined results: a null or
empty text has no spans; a repeated id has the spans of all its rows once; null
ids are kept and have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
SUPPORT = 4
CONFIDENCE = 0.8
ROUNDS = 3

_LOCAL = "[A-Za-z0-9._%+-]"
#: The forms, written so that a search never scans a character run twice.
_FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Strings that may be identifiers: 7 to 19 digits with separators, or an address
#: that hides its at sign.
_LOOSE = (
    r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z._-])[A-Za-z0-9._-]{1,64}+ ?[\[(](?i:at)[\])] ?[A-Za-z0-9.-]{3,64}"
)
_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?"


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Every match of every form in each text, with its place and the words around it."""
    text = F.col("text")
    forms = [*_FORMS.items(), ("loose", _LOOSE)]
    each = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.when(
                    text.contains("@") if kind == "email" else text.rlike("[0-9]|(?i)[\\[(]at[\\])]"),
                    F.struct(
                        F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found"),
                        F.split(text, form, -1).alias("gaps"),
                    ),
                ).alias("m"),
            )
            for kind, form in forms
        )
    )
    edge = lambda gap: F.struct(
        F.length(gap).alias("size"),
        F.lower(F.regexp_extract(F.right(gap, F.lit(80)), r"(\S+\s+\S+)\s*$", 1)).alias("before"),
        F.lower(F.regexp_extract(F.left(gap, F.lit(40)), r"^\s*(\S+)", 1)).alias("after"),
    )
    found = (
        texts.where(text.rlike("[0-9@]|(?i)[\\[(]at[\\])]"))
        .select("doc_id", F.explode(each).alias("x"))
        .select("doc_id", "x.kind", "x.m.found", "x.m.gaps")
        .where(F.size("found") > 0)
        .select("doc_id", "kind", "found", F.transform("gaps", edge).alias("gaps"))
        .select(
            "doc_id",
            "kind",
            F.posexplode(F.arrays_zip("found", "gaps")).alias("i", "x"),
            F.col("gaps").alias("all"),
        )
        .where("x.found is not null")
        .select(
            "doc_id",
            "kind",
            "i",
            F.col("x.found").alias("value"),
            F.col("x.gaps.size").alias("gap"),
            F.col("x.gaps.before").alias("before"),
            F.get("all", F.col("i") + 1)["after"].alias("after"),
        )
    )
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return found.withColumn("end", end).select(
        "doc_id",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
        "before",
        "after",
    )


def _learnt(loose: DataFrame, known: DataFrame) -> DataFrame:
    """``kind``, ``value`` of the strings that the bootstrap accepts."""
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    fits = F.filter(
        F.array(
            F.when(F.col("value").rlike(r"(?i)[\[(]at[\])]"), F.lit("email")),
            F.when(digits.between(13, 19) & ~F.col("value").contains("."), F.lit("card")),
            F.when(digits.between(7, 15), F.lit("phone")),
        ),
        lambda k: k.isNotNull(),
    )
    words = F.array(
        F.when(F.col("before") != "", F.concat(F.lit("< "), "before")),
        F.when(
            (F.col("before") != "") & (F.col("after") != ""),
            F.concat_ws(" ", F.element_at(F.split("before", r"\s+"), -1), F.lit("<>"), "after"),
        ),
    )
    around = lambda df: df.withColumn("pattern", F.explode(words)).where("pattern is not null")
    edge = ["pattern", "value", "kind"]
    seeds = around(known).select(*edge, F.lit(True).alias("seed"))
    others = around(loose.withColumn("kind", F.explode(fits))).select(*edge, F.lit(False).alias("seed"))
    # a pattern without other strings has nothing to find
    seeds = seeds.join(others.select("pattern", "kind").distinct(), ["pattern", "kind"], "left_semi").select(*edge, "seed")
    edges = stored(
        seeds.unionByName(others)
        .groupBy(*edge)
        .agg(F.bool_or("seed").alias("seed"))
        .withColumn("score", F.col("seed").cast("double")),
        "personal-data",
    )
    for _ in range(ROUNDS):
        patterns = (
            edges.groupBy("pattern", "kind")
            .agg(F.avg("score").alias("reliable"), F.count_if(F.col("score") > 0).alias("support"))
            .where((F.col("support") >= SUPPORT) & (F.col("reliable") >= CONFIDENCE))
        )
        sure = edges.join(patterns, ["pattern", "kind"]).groupBy("value", "kind").agg(
            F.max("reliable").alias("sure")
        )
        edges = stored(
            edges.join(sure, ["value", "kind"], "left").select(
                *edge, "seed", F.greatest("score", F.coalesce("sure", F.lit(0.0))).alias("score")
            ),
            "personal-data",
        )
    return edges.where(~F.col("seed") & (F.col("score") >= CONFIDENCE)).select("kind", "value").distinct()


def personal_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``kind``, ``start``, ``end``, ``learnt`` (found by context)."""
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    matches = stored(_matches(texts).distinct(), "personal-data")
    base = matches.where((F.col("kind") != "loose") & _valid(F.col("kind"), F.col("value")))
    place = ["doc_id", "start", "end"]
    loose = matches.where("kind = 'loose'")
    overlaps = loose.join(
        base.select("doc_id", F.col("start").alias("s"), F.col("end").alias("e")), "doc_id"
    ).where("s < end and start < e")
    known = base.select("kind", "value", "before", "after").distinct()
    free = loose.join(overlaps.select(*place).distinct(), place, "left_anti")
    learnt = free.drop("kind").join(_learnt(free, known), "value").select("doc_id", "kind", "start", "end")
    first = learnt.groupBy(*place).agg(F.min("kind").alias("kind"))
    columns = ["doc_id", "kind", "start", "end"]
    return base.select(*columns, F.lit(False).alias("learnt")).unionByName(
        first.select(*columns, F.lit(True).alias("learnt"))
    )


def _ordered(spans: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind", "learnt"))).alias("spans")
    )


def span_digests(documents: DataFrame) -> DataFrame:
    """One row for each document: the number of matches of each known form, the
    SHA-256 of their list, and the list of all spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    base = F.filter("spans", lambda s: ~s["learnt"])
    count = lambda kind: F.coalesce(
        F.size(F.filter("spans", lambda s: (s["kind"] == kind) & ~s["learnt"])), F.lit(0)
    ).cast("long")
    found = _ordered(personal_spans(documents))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *(F.when(F.col("spans").isNull(), F.lit(0).cast("long")).otherwise(count(k)).alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce(listed(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans"),
    )


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind in brackets.
    Of overlapping spans the first counts, and it reaches to the end of them all."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        later = span["start"] >= done["end"]
        between = F.substring("text", done["end"].cast("int") + 1, (span["start"] - done["end"]).cast("int"))
        return F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            F.when(later, F.concat(done["text"], between, F.lit("["), F.upper(span["kind"]), F.lit("]")))
            .otherwise(done["text"])
            .alias("text"),
        )

    done = F.aggregate("_personal_spans", start, step)
    rest = F.substring("text", done["end"].cast("int") + 1, F.length("text"))
    found = _ordered(personal_spans(documents)).withColumnRenamed("spans", "_personal_spans")
    text = F.when(F.col("_personal_spans").isNull(), F.col("text")).otherwise(F.concat(done["text"], rest))
    joined = documents.join(found, "doc_id", "left")
    return joined.withColumn("text", text).select(*documents.columns)
