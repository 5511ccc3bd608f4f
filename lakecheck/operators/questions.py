"""Tables of questions: routing, log filters, prompt assembly, model calls and SQL replies.

Everything that can be a native expression is one: keyword routing counts term hits with
``filter`` over literal term arrays, question filters join a pre-aggregated lookup of the
latest run, and reply parsing is regular expressions.  Only a caller's language-model
function runs in Python, batched through ``mapInPandas`` and applied to the rows that need it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.cleaning import strip_space
from lakecheck.operators import reports as R

Chat = Callable[[str, str], str]

STRATEGIES = ("sql", "rag", "hybrid")

# ----------------------------------------------------------------------------- routing


def load_terms(routing_terms: DataFrame, max_terms: int = 10_000) -> dict[str, list[str]]:
    """The term lists of each strategy from a routing-terms table (a small, fixed dimension).

    The table is checked to hold at most ``max_terms`` rows before it is read.
    """
    n = routing_terms.limit(max_terms + 1).count()
    if n > max_terms:
        raise ValueError(f"routing terms table has more than {max_terms} rows")
    out: dict[str, list[str]] = {s: [] for s in STRATEGIES}
    for r in routing_terms.select("strategy", "term").distinct().orderBy("strategy", "term").collect():
        out.setdefault(r["strategy"], []).append(r["term"])
    return out


def _hits(q: Column, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(0)
    arr = F.array(*[F.lit(t) for t in terms])
    return F.size(F.filter(arr, lambda t: q.contains(t)))


def route(questions: DataFrame, terms: Mapping[str, Sequence[str]], text: str = "text",
          q_id: str = "question_id") -> DataFrame:
    """Route each question to sql, rag or hybrid by keyword hits, with a confidence.

    Any hybrid hit, or hits of both other kinds, gives hybrid at 0.9; one kind gives that
    strategy at ``min(0.5 + 0.15 x hits, 1)``; no hit gives rag at 0.3.
    """
    q = F.lower(F.coalesce(F.col(text), F.lit("")))
    scored = questions.select(F.col(q_id).alias("question_id"),
                              _hits(q, terms.get("sql", [])).alias("_s"),
                              _hits(q, terms.get("rag", [])).alias("_r"),
                              _hits(q, terms.get("hybrid", [])).alias("_h"))
    strategy = (F.when((F.col("_h") > 0) | ((F.col("_s") >= 1) & (F.col("_r") >= 1)), "hybrid")
                .when(F.col("_s") > F.col("_r"), "sql").when(F.col("_r") > F.col("_s"), "rag").otherwise("rag"))
    conf = (F.when(strategy == "hybrid", F.lit(0.9))
            .when(strategy == "sql", F.least(F.lit(0.5) + F.col("_s") * 0.15, F.lit(1.0)))
            .when(F.col("_r") > F.col("_s"), F.least(F.lit(0.5) + F.col("_r") * 0.15, F.lit(1.0)))
            .otherwise(F.lit(0.3)))
    return scored.select("question_id", strategy.alias("strategy"), F.round(conf, 2).alias("confidence"),
                         F.lit("keywords").alias("method"))


def strategy_from_reply(reply: Column) -> Column:
    """The strategy a model reply names, by priority hybrid, sql, rag (null when none)."""
    r = F.lower(F.coalesce(reply, F.lit("")))
    return F.when(r.contains("hybrid"), "hybrid").when(r.contains("sql"), "sql").when(r.contains("rag"), "rag")


ROUTER_PROMPT = ("Classify the question for a data-quality assistant. Answer with one word: "
                 "sql for figures from the check log, rag for concepts from the documentation, "
                 "hybrid for both.")


def route_with_model(routes: DataFrame, questions: DataFrame, chat: Chat | None = None,
                     threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Send routes below ``threshold`` to a model; its reply decides, at confidence 0.85.

    Only the low-confidence rows reach Python.  A failed call keeps the keyword route, and
    without a model (``chat`` None) no call is made, so every keyword route stands.
    """
    if chat is None:
        return routes
    low = routes.filter(F.col("confidence") < threshold).join(
        questions.select("question_id", F.col(text).alias("_q")), "question_id")
    replies = call_model(low, "_q", ROUTER_PROMPT, chat, out="_reply")
    chosen = F.coalesce(strategy_from_reply(F.col("_reply")), F.col("strategy"))
    asked = replies.select(
        "question_id",
        F.when(F.col("_status") == "success", chosen).otherwise(F.col("strategy")).alias("strategy"),
        F.when(F.col("_status") == "success", F.lit(0.85)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(F.col("_status") == "success", F.lit("llm")).otherwise(F.col("method")).alias("method"),
    )
    return routes.filter(F.col("confidence") >= threshold).unionByName(asked)


def routes_after_replies(routes: DataFrame, replies: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Routes below ``threshold`` replaced by the one that the newest model reply names, if any."""
    newest = replies.groupBy("question_id").agg(F.max_by("reply", F.struct("replied_at", "reply_id")).alias("_reply"))
    named = F.when(F.col("confidence") < threshold, strategy_from_reply(F.col("_reply")))
    return routes.join(newest, "question_id", "left").select(
        "question_id", F.coalesce(named, "strategy").alias("strategy"),
        F.when(named.isNotNull(), 0.85).otherwise(F.col("confidence")).alias("confidence"),
        F.when(named.isNotNull(), "llm").otherwise(F.col("method")).alias("method"),
    )


def routing_accuracy(stages: Mapping[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Precision and recall of each strategy for each named set of routes.

    ``labels`` holds the ``expected_route`` of some questions; other words than the three
    strategies do not count as labels.  Every stage has a row for each strategy.
    """
    strategies = ["sql", "rag", "hybrid"]
    wanted = labels.select(
        "question_id", F.lower(F.regexp_replace("expected_route", r"^\s+|\s+$", "")).alias("expected")
    ).where(F.col("expected").isin(strategies))
    out = None
    for stage, routes in stages.items():
        expected = {s: F.col("expected") == s for s in strategies}
        routed = {s: F.col("strategy") == s for s in strategies}
        counts = wanted.join(routes, "question_id").agg(F.array(*(F.struct(
            F.lit(s).alias("strategy"), F.count_if(expected[s]).alias("n_expected"), F.count_if(routed[s]).alias("n_routed"),
            F.count_if(expected[s] & routed[s]).alias("n_correct"),
        ) for s in strategies)).alias("counts"))
        part = counts.select(F.lit(stage).alias("stage"), F.inline("counts"))
        out = part if out is None else out.unionByName(part)
    return out.select(
        "*", F.try_divide("n_correct", "n_routed").alias("precision"), F.try_divide("n_correct", "n_expected").alias("recall")
    )


# ----------------------------------------------------------------------------- model calls

def offline_chat(system: str, user: str) -> str:
    """The offline stand-in for a language model: an empty reply."""
    return ""


def call_model(df: DataFrame, prompt_col: str, system: str, chat: Chat | None = None,
               out: str = "answer") -> DataFrame:
    """Add ``out`` (the model's reply) and ``_status`` / ``_error`` for each row.

    The call runs in ``mapInPandas`` over Arrow batches; one failing row is recorded as an
    error and does not stop the others.
    """
    chat = chat or offline_chat
    schema = T.StructType(list(df.schema.fields) + [T.StructField(n, T.StringType()) for n in (out, "_status", "_error")])

    def run(batches):
        for pdf in batches:
            answers, statuses, errors = [], [], []
            for p in pdf[prompt_col].tolist():
                try:
                    answers.append(chat(system, "" if p is None else str(p)))
                    statuses.append("success")
                    errors.append(None)
                except Exception as exc:  # per-row failure is data, not a job failure
                    answers.append(None)
                    statuses.append("error")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(**{out: answers, "_status": statuses, "_error": errors})

    return df.mapInPandas(run, schema)


ANSWER_PROMPT = ("You are a data-quality assistant. Answer from the data and the documentation "
                 "given in the message only, and say when they do not contain the answer.")

OFFLINE_NOTICE = "[offline mode: no language model is configured; the assembled context follows]\n\n"


def batch_answer(prompts: DataFrame, chat: Chat | None = None, prompt_col: str = "prompt",
                 provider: str = "offline") -> DataFrame:
    """Answer every prompt; per row ``status`` is success or error.

    Without a model the answer is a notice followed by the prompt.
    """
    if chat is None:
        return prompts.select(
            "*", F.concat(F.lit(OFFLINE_NOTICE), F.col(prompt_col)).alias("answer"),
            F.lit("success").alias("status"), F.lit(None).cast("string").alias("error"),
            F.lit(provider).alias("provider"))
    answered = call_model(prompts, prompt_col, ANSWER_PROMPT, chat)
    return answered.withColumnsRenamed({"_status": "status", "_error": "error"}).withColumn(
        "provider", F.lit(provider))


# ----------------------------------------------------------------------------- SQL replies

# The query used when a reply holds no recognisable statement: the failing checks, worst first.
FALLBACK_SQL = ("SELECT entity, domain, status, check_name, check_category, failed_pct, description "
                "FROM check_log WHERE status = 'FAIL' ORDER BY failed_pct DESC")

# Statement words that make a query unsafe to run, each with its trailing space.
UNSAFE_WORDS = ["drop ", "delete ", "update ", "insert ", "alter ", "truncate ", "exec ", "execute "]


def extract_sql(replies: DataFrame, reply: str = "reply") -> DataFrame:
    """The statement in each reply: fences removed, from the first SELECT or WITH to the end."""
    r = F.coalesce(F.col(reply), F.lit(""))
    r = F.regexp_replace(F.regexp_replace(r, r"(?i)```sql", ""), r"```", "")
    r = strip_space(r)
    found = F.regexp_extract(r, r"(?is)((?:select|with)(?:\W.*)?)$", 1)
    has = found != ""
    return replies.select(
        "*",
        F.when(has, strip_space(found)).otherwise(F.lit(FALLBACK_SQL)).alias("sql"),
        (~has).alias("used_fallback"),
    )


def is_safe_sql(sql: Column) -> Column:
    """The read-only screen: starts with select or with, and holds no unsafe word."""
    s = F.lower(strip_space(F.coalesce(sql, F.lit(""))))
    bad = F.lit(False)
    for w in UNSAFE_WORDS:
        bad = bad | s.contains(w)
    return (F.length(s) > 0) & ~bad & (s.startswith("select") | s.startswith("with"))


# Expressions of this package only compute values, but for one that calls any Java method.
_VALUE_EXPRESSIONS = "org.apache.spark.sql.catalyst.expressions."
_CALLS_JAVA = {"CallMethodViaReflection", "TryReflect"}
_SUBQUERIES = {"ScalarSubquery", "LateralSubquery", "ListQuery", "Exists"}
_LITERAL_ROWS = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}


def _items(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def refused_parts(statement: DataFrame, views: Collection[str]) -> list[str]:
    """What an analysed statement does beyond computing values from the temporary ``views``.

    The plan is inspected, not the text, so quoting, comments and nesting make no difference.
    """
    found = []
    plans, expressions = [statement._jdf.queryExecution().analyzed()], []
    while plans or expressions:
        if plans:
            plan = plans.pop()
            kind = plan.getClass().getSimpleName()
            if kind == "View":
                name = plan.desc().identifier()
                if not plan.isTempView() or name.table().lower() not in views:
                    found.append(f"table {name.unquotedString()}")
                continue  # what a given view reads is its owner's business
            inner = _items(plan.children()) + (_items(plan.cteDefs()) if kind == "WithCTE" else [])
            if not inner and kind not in _LITERAL_ROWS:
                found.append(f"source {kind}")
            plans += inner
            expressions += _items(plan.expressions())
        else:
            expression = expressions.pop()
            name = expression.getClass().getName()
            short = name.rsplit(".", 1)[1]
            if not name.startswith(_VALUE_EXPRESSIONS) or short in _CALLS_JAVA:
                found.append(f"function {short}")
            if short in _SUBQUERIES:
                plans.append(expression.plan())
            expressions += _items(expression.children())
    return found


def run_statements(spark: SparkSession, statements: DataFrame, views: Mapping[str, DataFrame],
                   results: str, sql: str = "sql") -> DataFrame:
    """Run each distinct screened statement as a read-only subquery over ``views``.

    Each statement is its own query plan, so the distinct statements are planned one by one on
    the driver.  Its whole result is stored as a table in a folder of its own under ``results``,
    which is named in ``result``.  Statements may only compute values from ``views`` (see
    :func:`refused_parts`).  One that is refused or fails yields status ``error`` with the message.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    by_path = spark.conf.get("spark.sql.runSQLOnFiles")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    found = []
    try:
        for place, row in enumerate(statements.select(sql).distinct().toLocalIterator()):
            text, path = row[sql], f"{results}/statement-{place:06d}"
            try:
                rows = spark.sql(f"SELECT * FROM (\n{text.rstrip().rstrip(';')}\n) AS screened")
                if refused := refused_parts(rows, {name.lower() for name in views}):
                    raise ValueError("the statement may not use " + ", ".join(refused))
                names = rows.columns
                rows.toDF(*(f"{n}_{i}" if names.count(n) > 1 else n for i, n in enumerate(names))).write.parquet(path)
                found.append((text, "success", None, spark.read.parquet(path).count(), ",".join(names), path))
            except Exception as exc:  # a bad statement is reported, the others still run
                found.append((text, "error", f"{type(exc).__name__}: {exc}", None, None, None))
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", by_path)
    out = spark.createDataFrame(
        found, f"{sql} string, status string, error string, n_rows long, columns string, result string")
    return statements.join(out, sql, "left")


# ----------------------------------------------------------------------------- log filters

AGGREGATE_WORDS = ["rate", "taux", "pourcentage", "%", "ratio", "global", "total", "combien", "comparer", "compare"]
ENTITY_IDS = ["fr", "uk", "it", "ch", "us"]
# Domain words in priority order, and the domain each one means.
DOMAIN_WORDS = [("customer", "customer"), ("claims", "claims"), ("policies", "policies"),
                ("underwriting", "policies")]

_ANY = "*"


def question_filters(questions: DataFrame, text: str = "text", entities: Sequence[str] = ENTITY_IDS) -> DataFrame:
    """Per question: whether it asks for an aggregate, and the entity, status and domain it names."""
    q = F.lower(F.coalesce(F.col(text), F.lit("")))
    agg = F.lit(False)
    for w in AGGREGATE_WORDS:
        agg = agg | q.contains(w)
    ent = F.lit(None).cast("string")
    for e in reversed(list(entities)):
        ent = F.when(q.rlike(rf"(?U)(^|[^\p{{L}}]){e}([^\p{{L}}]|$)"), F.lit(e)).otherwise(ent)
    status = F.when(q.contains("fail"), "FAIL").when(q.contains("warn"), "WARN")
    dom = F.lit(None).cast("string")
    for w, d in reversed(DOMAIN_WORDS):
        dom = F.when(q.contains(w), F.lit(d)).otherwise(dom)
    none = F.lit(None).cast("string")
    return questions.select(
        F.col("question_id"), agg.alias("is_aggregate"),
        F.when(agg, none).otherwise(ent).alias("entity_filter"),
        F.when(agg, none).otherwise(status).alias("status_filter"),
        F.when(agg, none).otherwise(dom).alias("domain_filter"),
    )


def filter_lookup(run: DataFrame, preview: int = 15) -> DataFrame:
    """Matches and preview for every combination of entity, status and domain filters.

    Each run row is counted under the 8 generalisations of its (entity, status, domain), with
    ``*`` for an absent filter, so a question's filters become a plain equi-join key.  The
    lookup has at most 8 rows per run row.
    """
    rows = run.select("entity", "status", "domain", "check_name")

    def opts(c: str) -> Column:
        return F.array(F.col(c), F.lit(_ANY))

    g = rows.select(F.explode(opts("entity")).alias("k_entity"), "entity", "status", "domain", "check_name")
    g = g.select("*", F.explode(opts("status")).alias("k_status"))
    g = g.select("*", F.explode(opts("domain")).alias("k_domain"))
    return g.groupBy("k_entity", "k_status", "k_domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.slice(F.array_sort(F.collect_list(F.struct("entity", "domain", "check_name"))), 1, preview).alias("_p"),
    ).select("k_entity", "k_status", "k_domain", "n_matches",
             F.transform("_p", lambda s: F.concat(s["entity"], F.lit("/"), s["check_name"])).alias("preview"))


def log_filter(questions: DataFrame, run: DataFrame, text: str = "text", preview: int = 15) -> DataFrame:
    """Per question: its filters, the number of latest-run rows meeting them and a preview.

    The lookup holds at most 8 rows per row of one run; adaptive execution broadcasts it once
    its measured size is known, so the questions are joined without a shuffle of their own.
    """
    f = question_filters(questions, text)
    lookup = filter_lookup(run, preview)
    j = f.join(lookup, (F.coalesce(f["entity_filter"], F.lit(_ANY)) == lookup["k_entity"])
               & (F.coalesce(f["status_filter"], F.lit(_ANY)) == lookup["k_status"])
               & (F.coalesce(f["domain_filter"], F.lit(_ANY)) == lookup["k_domain"]), "left")
    return j.select("question_id", "is_aggregate", "entity_filter", "status_filter", "domain_filter",
                    F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"),
                    F.coalesce(F.col("preview"), F.array().cast("array<string>")).alias("preview"))


def stats_block(run: DataFrame) -> DataFrame:
    """The statistics text of a run, overall then per entity in entity order (one row)."""
    t = R.run_totals(run)
    line = F.format_string(
        "%s: %d checks, %d PASS (%.1f%%), %d WARN (%.1f%%), %d FAIL (%.1f%%), %d ERROR; worst %s; blockers %d",
        F.coalesce(F.col("entity"), F.lit("all entities")), "total_checks", "nb_pass", "pass_rate_pct",
        "nb_warn", "warn_rate_pct", "nb_fail", "fail_rate_pct", "nb_error", "worst_status", "blockers")
    runs = run.groupBy(F.lit(1).alias("_k")).agg(
        F.max_by("run_id", F.struct("executed_at", "run_id")).alias("run_id"),
        F.max("executed_at").alias("executed_at"))
    lines = t.groupBy(F.lit(1).alias("_k")).agg(F.array_sort(F.collect_list(F.struct(
        F.col("entity").isNotNull().alias("o"), F.coalesce("entity", F.lit("")).alias("e"),
        line.alias("l")))).alias("_lines"))
    return runs.join(lines, "_k").select(
        "run_id", "executed_at",
        F.concat(F.lit("Statistics of run "), F.col("run_id"), F.lit(":\n"),
                 F.array_join(F.transform("_lines", lambda s: s["l"]), "\n")).alias("stats"))


# ----------------------------------------------------------------------------- prompts

NO_CONTEXT = "(no data or documentation was selected for this question)"


def assemble(questions: DataFrame, routes: DataFrame, filters: DataFrame, stats: DataFrame,
             context: DataFrame, use_data: bool = True, use_docs: bool = True, text: str = "text") -> DataFrame:
    """Per question: the data block (sql, hybrid) and retrieval block (rag, hybrid), then the question.

    ``stats`` is one row; it is broadcast.  Sources are sorted and distinct.
    """
    one = F.broadcast(stats.select(F.lit(1).alias("_k"), "stats"))
    q = (questions.select("question_id", F.col(text).alias("question"), F.lit(1).alias("_k"))
         .join(routes, "question_id", "left").join(filters, "question_id", "left")
         .join(context, "question_id", "left").join(one, "_k", "left"))
    wants_data = F.col("strategy").isin("sql", "hybrid") & F.lit(use_data)
    wants_docs = F.col("strategy").isin("rag", "hybrid") & F.lit(use_docs)
    data_block = F.concat(
        F.lit("DATA\n"), F.col("stats"), F.lit("\nMatching checks: "), F.col("n_matches").cast("string"),
        F.lit("\n"), F.array_join(F.coalesce(F.col("preview"), F.array().cast("array<string>")), "\n"))
    docs_block = F.concat(F.lit("DOCUMENTATION\n"), F.coalesce(F.col("context"), F.lit("")))
    blocks = F.filter(F.array(F.when(wants_data, data_block), F.when(wants_docs, docs_block)),
                      lambda b: b.isNotNull())
    body = F.when(F.size(blocks) > 0, F.array_join(blocks, "\n\n")).otherwise(F.lit(NO_CONTEXT))
    prompt = F.concat(body, F.lit("\n\nQUESTION\n"), F.coalesce(F.col("question"), F.lit("")))
    sources = F.when(wants_docs, F.array_sort(F.array_distinct(F.coalesce(F.col("sources"),
                                                                          F.array().cast("array<string>")))))
    return q.select("question_id", "strategy", "confidence", "method", prompt.alias("prompt"),
                    F.coalesce(sources, F.array().cast("array<string>")).alias("sources"),
                    F.when(wants_docs, F.coalesce(F.col("n_chunks"), F.lit(0))).otherwise(F.lit(0)).alias("n_chunks"))


NL_TO_SQL_PROMPT = (
    "Write one read-only Spark SQL query that answers the question. Tables: "
    "check_log(run_id, executed_at, entity, domain, check_level, check_name, check_category, description, "
    "rows_total, rows_failed, failed_pct, status), customer_kpis, claims_kpis, policies_kpis, gold_dashboard "
    "(one row per entity). Return only the query.")


def nl_to_sql(questions: DataFrame, chat: Chat | None = None, text: str = "text") -> DataFrame:
    """Ask a model for a read query per question, then extract and screen its reply."""
    asked = call_model(questions.select("question_id", F.col(text).alias("question")), "question",
                       NL_TO_SQL_PROMPT, chat, out="reply")
    ex = extract_sql(asked, "reply")
    return ex.select("question_id", "question", "reply", "sql", "used_fallback",
                     is_safe_sql(F.col("sql")).alias("is_safe"), F.col("_status").alias("status"))
