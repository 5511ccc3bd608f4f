"""Secrets in text: regular expressions behind a trigram index.

For every rule the trigrams that any match must contain are derived from its expression.  An
index holds, for these trigrams, the documents they occur in.  Intersecting its postings leaves
few candidates, and only these are searched.  A rule whose matches need no particular trigram is
searched for in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ALTERNATIVES = 32


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` must be written so that Java and Python read it alike; a match counts if the given
    group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("url_login", r"[a-z]{2,10}://[A-Za-z0-9_.-]+:[^\s/:@]{4,}@"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that every match contains: all clauses must hold, and a clause holds if
    all trigrams of one of its alternatives occur.  Empty if nothing is mandatory."""
    clauses: list[list[frozenset[str]]] = []
    _literal_strings(_parser.parse(pattern), clauses, top=True)
    return clauses


def _literal_strings(tokens, clauses: list, top: bool = False) -> set[str] | None:
    """All strings a sequence can match, or None if they can't be listed; long enough literal
    stretches of a top-level sequence become clauses."""
    found: set[str] | None = {""}
    listed = True

    def close() -> None:
        if top and found and all(len(text) >= 3 for text in found):
            options = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in found}
            clauses.append([option for option in options if not any(other < option for other in options)])

    for kind, value in tokens:
        options = _options(kind, value)
        joined = {a + b for a, b in product(found, options)} if options else set()
        if options and len(joined) <= MAX_ALTERNATIVES:
            found = joined
        else:
            close()
            listed = False
            found = set(options) if options else {""}
    close()
    return found if listed else None


def _options(kind, value) -> set[str] | None:
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(part is op.LITERAL for part, _ in value):
        return {chr(code).lower() for _, code in value}
    if kind is op.SUBPATTERN:
        return _literal_strings(value[3], [])
    if kind is op.BRANCH:
        parts = [_literal_strings(branch, []) for branch in value[1]]
        return None if any(part is None for part in parts) else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _literal_strings(value[2], [])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str = "key", text_col: str = "body") -> DataFrame:
    """``(trigram, key)`` for each of the given trigrams that occurs in the lower-cased text."""
    lowered = docs.select(key, F.lower(text_col).alias("lowered"))
    there = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(there).alias("trigram"), key)


def candidates(postings: DataFrame, rules: list[SecretRule], key: str = "key") -> DataFrame:
    """``(key, kinds)``: the documents whose trigrams satisfy a rule's query."""
    spark = postings.sparkSession
    listed, clauses = [], []
    for rule in rules:
        query = trigram_query(rule.pattern)
        clauses.append((rule.kind, len(query)))
        for number, clause in enumerate(query):
            for option, trigrams in enumerate(clause):
                listed += [(rule.kind, number, option, len(trigrams), trigram) for trigram in trigrams]
    queries = spark.createDataFrame(listed, "kind string, clause int, option int, needed int, trigram string")
    needed = spark.createDataFrame(clauses, "kind string, clauses int")
    return (
        postings.join(F.broadcast(queries), "trigram")
        .groupBy(key, "kind", "clause", "option", "needed").agg(F.count("*").alias("n")).where("n >= needed")
        .groupBy(key, "kind").agg(F.count_distinct("clause").alias("met"))
        .join(F.broadcast(needed), "kind").where("met = clauses")
        .groupBy(key).agg(F.collect_set("kind").alias("kinds"))
    )


def spans_of(text: Column, rule: SecretRule, order: int) -> Column:
    """``array<struct<start, order, end, kind>>`` of a rule's matches, in characters, end exclusive.

    Splitting at the matches gives the stretches between them; running lengths of both give the places.
    """
    pattern = F.lit(rule.pattern)
    between, matches = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    start = lambda state, pair: state["at"] + F.length(pair["gap"])
    walked = F.aggregate(
        F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("gap"), matches.alias("hit")),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda state, pair: F.struct(
            (start(state, pair) + F.length(pair["hit"])).alias("at"),
            F.concat(
                state["spans"],
                F.when(
                    F.length(F.regexp_extract(pair["hit"], rule.pattern, rule.group)) >= rule.least,
                    F.array(F.struct(
                        start(state, pair).alias("start"), F.lit(order).alias("order"),
                        (start(state, pair) + F.length(pair["hit"])).alias("end"), F.lit(rule.kind).alias("kind"),
                    )),
                ).otherwise(empty),
            ).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return F.when(F.regexp_like(text, pattern), walked).otherwise(empty)


def find_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and ``spans`` of every document: an array of ``(start, order, end, kind)`` sorted by
    start and the order of the rules.

    Texts are only moved for the candidates of the trigram index.  A null text counts as empty;
    repeated rows and rows without an id each get their own result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"), F.xxhash64(F.col(id_col), text).alias("key"))
    places = {rule.kind: place for place, rule in enumerate(rules)}
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    scanned = [rule for rule in rules if rule not in indexed]
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = rows.select("id", "key", F.concat(nothing, *(spans_of(F.col("body"), rule, places[rule.kind]) for rule in scanned)).alias("spans"))
    if indexed:
        trigrams = sorted({t for rule in indexed for clause in trigram_query(rule.pattern) for option in clause for t in option})
        chosen = candidates(trigram_postings(rows, trigrams), indexed)
        verified = rows.join(chosen, "key").select(
            F.col("key"), F.col("id").alias("other"),
            F.concat(*(
                F.when(F.array_contains("kinds", rule.kind), spans_of(F.col("body"), rule, places[rule.kind])).otherwise(nothing)
                for rule in indexed
            )).alias("more"),
        ).where(F.size("more") > 0).distinct()
        found = found.join(verified, (found["key"] == verified["key"]) & found["id"].eqNullSafe(verified["other"]), "left").select(
            "id", F.concat("spans", F.coalesce("more", nothing)).alias("spans")
        )
    return found.select(F.col("id").alias(id_col), F.array_sort("spans").alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
