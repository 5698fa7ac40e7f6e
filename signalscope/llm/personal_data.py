r"""Personal data in text, in DataFrame expressions only.

Four kinds of identifier are read off their form: e-mail addresses, IP addresses, payment
card numbers (with a right check digit) and phone numbers (with a country code).  These
seed a bootstrap that finds identifiers which their form alone does not give away:

1. everything that looks like an identifier, groups of digits with blanks and "(at)"
   included, and the word before it is an edge of a graph between contexts ("phone:") and
   instances;
2. a context's trust for a kind is the share of instances of the kind among those and the
   ones that speak against it: of another kind, or of a form that the kind cannot have.
   An instance's score is the best trust among its contexts; each feeds the other for
   ROUNDS rounds, so that contexts met with found instances are learned too;
3. instances that follow a context of high trust and support, and whose form does not
   speak against the kind, are added.

Null and empty texts hold nothing.  Spans of one kind never overlap; those of different
kinds may.  Repeated rows get the same spans, and count once as evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalscope.llm.shared import row_key, staged

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
BLOCK = 64
TRUST, SUPPORT = 0.9, 5

# Possessive quantifiers and lookbehinds keep the search linear; they match the same text
# as the plain patterns because what follows a run can never be part of it.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_AT = r"[(\[]at[)\]]"
# An address with "(at)", two to five groups of digits, or any word with a digit or @.
_WORD = (rf"(?<!\S)(?:[A-Za-z0-9._%+-]++ ?{_AT} ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
         r"|\(?[0-9]{2,6}\)?(?:[ .-]{1,2}[0-9]{2,6}){1,4}(?![ .-]?[0-9])(?![^\s.,;:!?)])"
         r"|[^\s0-9@]*+[0-9@]\S*+)")
_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    n = F.length(digits)
    doubled = F.transform(F.split(digits, ""), lambda d, i: F.when(
        (n - i) % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.length(digits).between(13, 19) & _luhn(digits),
            "phone": F.length(digits).between(9, 15)}.get(kind, F.lit(True))


def _check(kind: str):
    return lambda span: _valid(kind, span["value"])


def of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def running_sums(values: Column) -> Column:
    """The sum of an array's values up to each one.

    Sums are first taken within blocks, so that no value makes a step copy the whole array.
    """
    none = F.array().cast("array<int>")
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
    extend = lambda sums, x: F.concat(sums, F.array(last(sums) + x))

    def within(own: Column) -> Column:
        blocks = F.when(F.size(own) > 0, F.sequence(F.lit(0), F.floor((F.size(own) - 1) / BLOCK).cast("int"))).otherwise(none)
        return F.transform(blocks, lambda b: F.aggregate(
            F.slice(own, b * BLOCK + 1, F.lit(BLOCK)), none, extend))

    def shifted(sums: Column) -> Column:
        ends = F.aggregate(F.transform(sums, last), none, extend)
        return F.flatten(F.zip_with(sums, ends, lambda own, end: F.transform(own, lambda x: x + end - last(own))))

    # One-element arrays make variables of what is used more than once.
    return F.flatten(F.transform(F.transform(F.array(values), within), shifted))


def _found(text: Column, kind: str, form: str) -> Column:
    """All matches of ``form`` with their place and the word before them.

    The text between matches, from splitting at them, gives the places.
    """
    pieces = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1), lambda value, gap: F.struct(
        value.alias("value"), (F.length(gap) + F.length(value)).alias("length"),
        F.lower(F.regexp_extract(F.right(gap, F.lit(60)), r"(\S+)\s*$", 1)).alias("before"))), lambda p: p["value"].isNotNull())

    def placed(own: Column) -> Column:
        return F.zip_with(own, running_sums(F.transform(own, lambda p: p["length"])), lambda p, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before")))

    return F.flatten(F.transform(F.array(pieces), placed)).cast(f"array<{_SPAN}>")


def identifiers(text: Column) -> Column:
    """The identifiers that their form gives away, by kind and place."""
    none = F.array().cast(f"array<{_SPAN}>")
    parts = []
    for kind in KINDS:
        hint = F.contains(text, F.lit(_HINTS[kind])) if _HINTS[kind] else F.lit(True)
        parts.append(F.when(hint & text.rlike(_FORMS[kind]), F.filter(
            _found(text, kind, _FORMS[kind]), _check(kind))).otherwise(none))
    return F.concat(*parts)


def _fits(kind: Column, value: Column) -> Column:
    """Whether a word's form speaks for a kind once its context does."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (F.when(kind == "email", value.rlike(r"[^@\s]@[^@\s]|\(at\)|\[at\]"))
            .when(kind == "ip", value.rlike(r"^\W*[0-9a-fA-F]*(?:[.:][0-9a-fA-F]*){3,7}\W*$"))
            .when(kind == "card", digits.between(12, 19)).otherwise(digits.between(6, 15) & ~value.contains("@")))


def trusted_contexts(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(before, kind): contexts that announce a kind, from (before, value, kind) edges, in
    which the kind is null for instances that no form explains."""
    edges = staged(spark, edges.where("before <> ''").groupBy("before", "value").agg(F.max("kind").alias("kind")), "edges")
    learned = None
    for _ in range(ROUNDS):
        now = edges
        if learned is not None:
            guess = (edges.where("kind is null").join(learned, "before").where(_fits(F.col("guess"), F.col("value")))
                     .groupBy("value").agg(F.max_by("guess", "trust").alias("guess")))
            now = edges.join(guess, "value", "left").select("before", "value", F.coalesce("kind", "guess").alias("kind"))
        against = {k: F.coalesce(F.col("kind") != k, ~_fits(F.lit(k), F.col("value"))) for k in KINDS}
        by_kind = now.groupBy("before").agg(
            *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in KINDS],
            *[F.count(F.when(against[k], 1)).alias(f"not_{k}") for k in KINDS])
        most = F.greatest(*[F.struct(F.col(k).alias("n"), F.lit(k).alias("kind"), F.col(f"not_{k}").alias("against")) for k in KINDS])
        learned = staged(spark, by_kind.select("before", most.alias("most"), (most["n"] / (most["n"] + most["against"])).alias("trust"))
                         .where((F.col("most.n") >= SUPPORT) & (F.col("trust") >= TRUST))
                         .select("before", F.col("most.kind").alias("guess"), "trust"), "contexts")
        if learned.isEmpty():
            break
    return learned.select("before", F.col("guess").alias("kind"))


def uncovered(found: DataFrame) -> DataFrame:
    """(_row, start, end, value, before) of the ``words`` that share no place with a ``base``
    span, found by going through each text's spans in order from either end."""
    spans = found.where("size(words) > 0").select("_row", F.explode(F.concat(
        F.transform("base", lambda s: F.struct(s.alias("s"), F.lit(True).alias("base"))), F.transform("words", lambda s: F.struct(s.alias("s"), F.lit(False).alias("base"))))).alias("x"))
    spans = spans.select("_row", "x.base", "x.s.start", "x.s.end", "x.s.value", "x.s.before")
    text = Window.partitionBy("_row")
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(text.orderBy("start"))
    following = F.min(F.when(F.col("base"), F.col("start"))).over(text.orderBy(F.desc("start")))
    free = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (following.isNull() | (following >= F.col("end")))
    return spans.withColumn("free", free).where("free and not base").drop("base", "free")


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (spans that their form gives away) and ``spans`` (all), each
    an array of (kind, start, end) sorted by kind as listed and place."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_row", row_key())
    seeds = rows.where(text.rlike(f"[0-9@]|{_AT}")).select("_row", text.alias("t"))
    none = F.array().cast(f"array<{_SPAN}>")
    words = F.when(F.col("t").rlike(_WORD), _found(F.col("t"), "", _WORD)).otherwise(none)
    found = staged(spark, seeds.select("_row", identifiers(F.col("t")).alias("base"), words.alias("words"))
                   .where("size(base) + size(words) > 0").dropDuplicates(["_row"]), "identifiers")
    loose = uncovered(found)
    edges = (found.select(F.explode("base").alias("b")).select("b.before", "b.value", "b.kind")
             .union(loose.select("before", "value", F.lit(None).cast("string"))))
    contexts = trusted_contexts(spark, edges)
    added = (loose.join(contexts, "before").where(_fits(F.col("kind"), F.col("value")))
             .groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    both = found.select("_row", plain(F.col("base")).alias("base")).join(added, "_row", "left")
    every = F.concat("base", F.coalesce("added", empty))
    ordered = F.concat(*[F.array_sort(of_kind(every, k)) for k in KINDS])
    both = both.select("_row", "base", ordered.alias("spans")).where("size(spans) > 0")
    return (rows.join(both, "_row", "left").withColumn("base", F.coalesce("base", empty))
            .withColumn("spans", F.coalesce("spans", empty)).drop("_row"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; where spans of different
    kinds overlap, the first stands for what both cover."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(by_place, start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
        .otherwise(a["out"]).alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
