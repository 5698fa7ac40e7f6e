"""News search queries: parsed model replies, rule-based names and the per-row lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.functions.text import strip_ws

# Legal-form suffixes removed from company names to get a news search string.
LEGAL_FORMS = ["& Co.", "Inc.", "Inc", "Incorporated", "Corp.", "Corp", "Corporation",
               "Co.", "Co", "Company", "plc", "Ltd.", "Ltd", "N.V.", "SA"]


def _suffix_pattern(forms=LEGAL_FORMS) -> str:
    alternatives = "|".join(
        r"\s*".join(_quote(part) for part in form.split(" ")) for form in forms)
    return rf"(?i)(?:(?:^|[,\s]+)(?:{alternatives}))+$"


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def derive_query(name) -> F.Column:
    """Company name to search string: white space collapsed, trailing legal forms removed.

    Forms are whole words compared case-insensitively, with any comma or space before
    them, removed repeatedly ('X Co., Inc.' gives 'X').  When nothing would remain the
    collapsed name is kept.
    """
    collapsed = F.regexp_replace(strip_ws(name), r"(?U)\s+", " ")
    stripped = F.regexp_replace(collapsed, _suffix_pattern(), "")
    return F.when(stripped == "", collapsed).otherwise(stripped)


def derived_queries(companies: DataFrame) -> DataFrame:
    """Rule-based search string for every listed company."""
    return companies.select("company_id", "symbol", "company_name",
                            derive_query(F.col("company_name")).alias("search_query"))


def reply_elements(text) -> F.Column:
    """The reply's JSON array elements as raw JSON text, or null when the reply is void.

    Code fences are removed ('```json' first, then '```') and white space trimmed.  The
    reply is valid only as a JSON array whose every element is an object holding both
    ``Symbol`` and ``SearchQuery``; anything else voids the whole reply.
    """
    body = strip_ws(F.replace(F.replace(text, F.lit("```json"), F.lit("")),
                              F.lit("```"), F.lit("")))
    elements = F.from_json(body, "array<string>", {"allowSingleQuotes": "false"})
    # The JSON reader stops at the end of the first value; inside an object and inside an
    # array, text behind that value is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"a":'), body, F.lit("}"))).isNotNull()
    objects = F.forall(F.try_variant_get(whole, "$[0]", "array<variant>"),
                       lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    looks_like_array = body.startswith("[") & alone & F.coalesce(objects, F.lit(False))

    def complete(e):
        keys = F.json_object_keys(e)
        return (F.coalesce(F.array_contains(keys, "Symbol"), F.lit(False))
                & F.coalesce(F.array_contains(keys, "SearchQuery"), F.lit(False)))

    valid = looks_like_array & F.coalesce(F.forall(elements, complete), F.lit(False))
    return F.when(valid, elements)


def parse_query_replies(replies: DataFrame) -> DataFrame:
    """One row per element of every valid reply: symbol, search query and place."""
    exploded = replies.select("reply_id", "snapshot_id", "received_at",
                              F.posexplode(reply_elements(F.col("reply_text"))).alias("i", "e"))
    return exploded.select(
        "reply_id", "snapshot_id", "received_at",
        (F.col("i") + 1).cast("int").alias("pos"),
        F.get_json_object("e", "$.Symbol").alias("symbol"),
        F.get_json_object("e", "$.SearchQuery").alias("search_query"))


def without_reply(selected: DataFrame, replies: DataFrame) -> DataFrame:
    """Selected rows of workbooks that no valid reply answers; a valid empty array does."""
    valid = replies.filter(reply_elements(F.col("reply_text")).isNotNull())
    return selected.join(valid.select("snapshot_id"), "snapshot_id", "left_anti")


def query_lookup(parsed: DataFrame) -> DataFrame:
    """Per snapshot and symbol the last reply element (received_at, reply_id, place)."""
    last = F.max(F.struct("received_at", "reply_id", "pos", "search_query")).alias("last")
    return (parsed.groupBy("snapshot_id", "symbol").agg(last)
            .select("snapshot_id", "symbol", F.col("last.search_query").alias("reply_query"),
                    F.lit(True).alias("in_reply")))


def attach_queries(selected: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Add ``search_query`` and ``source`` ('reply', 'name' or 'none') to selected rows.

    The reply's value is used when present and non-null (an empty string stays);
    otherwise the company name; otherwise ''.  Symbols match exactly.
    """
    if lookup is None:
        rows = selected.withColumn("reply_query", F.lit(None).cast("string"))
    else:
        rows = selected.join(lookup.select("snapshot_id", "symbol", "reply_query"),
                             ["snapshot_id", "symbol"], "left")
    has_reply = F.col("reply_query").isNotNull()
    has_name = F.col("company_name").isNotNull()
    return rows.withColumns({
        "search_query": F.when(has_reply, F.col("reply_query"))
                         .when(has_name, F.col("company_name")).otherwise(F.lit("")),
        "source": F.when(has_reply, F.lit("reply")).when(has_name, F.lit("name"))
                   .otherwise(F.lit("none")),
    }).drop("reply_query")


def brand_names(companies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each company with the search text that most replies give for its symbol.

    ``parsed`` has the elements of all replies; a reply votes once for each text.  Symbols are
    compared trimmed and in upper case, texts exactly; of equals, the smaller text by code
    point wins.  A company without votes keeps its rule-based text (``source`` 'rule').
    Returns company_id, search_query, source, votes, share and rule_query.
    """
    text, symbol = strip_ws("search_query"), F.upper(strip_ws("symbol"))
    votes = (parsed.filter(F.col("search_query").rlike(r"[\p{L}\p{Nd}]"))
             .select("reply_id", symbol.alias("key"), text.alias("text")).distinct()
             .groupBy("key", "text").agg(F.count("*").alias("n")))
    won = votes.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("less"), "text")).alias("best"), F.sum("n").alias("cast"))
    listed = derived_queries(companies).withColumnRenamed("search_query", "rule_query").withColumn("key", symbol)
    n, voted = -F.col("best.less"), F.col("best").isNotNull()
    return listed.join(won, "key", "left").select(
        "company_id", F.when(voted, F.col("best.text")).otherwise(F.col("rule_query")).alias("search_query"),
        F.when(voted, "reply").otherwise("rule").alias("source"), F.coalesce(n, F.lit(0)).cast("bigint").alias("votes"),
        (n / F.col("cast")).alias("share"), "rule_query")
