"""Ready-made queries over a data folder holding the raw tables as ``<name>.parquet``.

Every function takes ``(spark, folder)`` and returns a DataFrame.  Reports use the fixed
report instant ``AS_OF``; jobs that write tables put them in a fresh folder under the
session's checkpoint root and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import reports as R
from lakecheck.operators import silver as S
from lakecheck.operators.merge import KeyedTable, latest_per_key, versions_per_key
from lakecheck.plans import jobs
from lakecheck.plans.insurance import AS_OF, DECLARED_RULES, STOCK_RULES
from lakecheck.session import scratch_path
from lakecheck.sources.tables import publish_table, read_table

BRONZE = {"customer": "customer_bronze", "claims": "claims_bronze", "policies": "policies_bronze"}


def bronze(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    return read_table(spark, folder, BRONZE[domain])


def silver(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    """The lazy silver table of a domain, cleaned at the report instant."""
    return jobs.clean(domain, bronze(spark, folder, domain), AS_OF, AS_OF)


def silvers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {d: silver(spark, folder, d) for d in BRONZE}


def check_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_log")


def entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entities")


# ----------------------------------------------------------------------------- silver

def _silver_written(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    out = scratch_path(spark, f"silver-{domain}")
    return jobs.silver_job(spark, {domain: bronze(spark, folder, domain)}, out, AS_OF, AS_OF)[domain]


def silver_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer extract cleaned, flagged and written partitioned by entity."""
    return _silver_written(spark, folder, "customer")


def silver_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim extract cleaned, flagged and written partitioned by entity."""
    return _silver_written(spark, folder, "claims")


def silver_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy extract cleaned, flagged, with its duration, written partitioned by entity."""
    return _silver_written(spark, folder, "policies")


def silver_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bad flags per entity, domain and flag, with all-entity totals."""
    return S.silver_summary(silvers(spark, folder))


# ----------------------------------------------------------------------------- quality


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole quality job: silver written, 20 rules per entity graded, appended to the log store,
    reported as CSV; returns the stored run."""
    root = scratch_path(spark, "quality-run")
    silver_tables = jobs.silver_job(spark, {d: bronze(spark, folder, d) for d in BRONZE},
                                    f"{root}/silver", AS_OF, AS_OF)
    return jobs.quality_job(spark, silver_tables, entities(spark, folder), f"{root}/log", AS_OF,
                            executed_at=AS_OF, report_path=f"{root}/report")


# ----------------------------------------------------------------------------- log reports

def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the most recent run in the check log history."""
    return R.latest_run(check_log(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The whole check history summarised by entity, domain, level, category and status."""
    return R.quality_summary(check_log(spark, folder))


def score_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and overall status per entity for the latest run."""
    return R.score_by_entity(R.latest_run(check_log(spark, folder)))


def score_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Score per entity and domain for the latest run."""
    return R.score_by_domain(R.latest_run(check_log(spark, folder)))


def status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-run checks per entity and domain, one column per status."""
    return R.status_pivot(R.latest_run(check_log(spark, folder)))


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-run counts, rates, worst status and blockers, per entity and overall."""
    return R.run_totals(R.latest_run(check_log(spark, folder)))


def top_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 worst failing checks of the latest run."""
    return R.top_failures(R.latest_run(check_log(spark, folder)), 20)


def readiness_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flat readiness of the latest run per entity and for the group."""
    return R.readiness_flat(R.latest_run(check_log(spark, folder)))


def readiness_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Category-weighted readiness and band per entity and domain."""
    return R.readiness_weighted(R.latest_run(check_log(spark, folder)))


def group_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the weighted readiness scores."""
    return R.group_readiness(R.readiness_weighted(R.latest_run(check_log(spark, folder))))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Score per run and entity in time order, with the change since the previous run."""
    return R.quality_trend(check_log(spark, folder))


def latest_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each check of the latest run against the run just before it."""
    return R.latest_run_changes(check_log(spark, folder))


def check_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Checks whose status got worse than in their previous run."""
    return R.check_regressions(check_log(spark, folder))


def run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each check of the oldest and the latest run, with the change in failed share."""
    return R.run_diff(check_log(spark, folder))


def failed_share_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check results whose failed share departs sharply from the check's own history."""
    return R.failed_share_alerts(check_log(spark, folder))


# ----------------------------------------------------------------------------- gold

def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Customer KPIs per entity."""
    return publish_table(spark, "customer_kpis", R.customer_kpis(silver(spark, folder, "customer")))


def claims_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Claims KPIs per entity."""
    return publish_table(spark, "claims_kpis", R.claims_kpis(silver(spark, folder, "claims")))


def policies_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Policies KPIs per entity."""
    return publish_table(spark, "policies_kpis", R.policies_kpis(silver(spark, folder, "policies")))


def gold_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Whole gold job: KPI tables and latest-run scores published; returns the dashboard table."""
    published, errors = jobs.publish_gold(spark, silvers(spark, folder), check_log(spark, folder),
                                          scratch_path(spark, "gold"))
    if "gold_dashboard" not in published:
        raise RuntimeError(f"dashboard not published: {errors}")
    return published["gold_dashboard"]


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-entity volumes, score and status from the dashboard, sorted by entity."""
    gold = jobs.gold_tables(silvers(spark, folder), check_log(spark, folder))
    return R.dashboard_summary(gold["gold_dashboard"])


# ----------------------------------------------------------------------------- integrity

def excess_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated identifiers per domain and entity in the raw extracts."""
    from lakecheck.operators.integrity import id_repeats
    from lakecheck.plans.insurance import KEYS

    out = None
    for domain in BRONZE:
        part = id_repeats(bronze(spark, folder, domain), KEYS[domain], domain)
        out = part if out is None else out.unionByName(part)
    return out


def _orphans_of(spark: SparkSession, folder: str, domain: str, id_col: str) -> DataFrame:
    from lakecheck.operators.integrity import orphans

    child = silver(spark, folder, domain).select(id_col, "customer_id", "entity")
    parent = silver(spark, folder, "customer").select("entity", "customer_id")
    return orphans(child, parent, ["entity", "customer_id"])


def orphan_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy rows whose customer is not in the same entity's customer extract."""
    return _orphans_of(spark, folder, "policies", "policy_id")


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows whose customer is not in the same entity's customer extract."""
    return _orphans_of(spark, folder, "claims", "claim_id")


def claims_without_active_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose customer held no policy of that product active on the incident date."""
    from lakecheck.operators.integrity import uncovered_claims

    claims = silver(spark, folder, "claims").select("claim_id", "customer_id", "entity", "product_type",
                                                    "incident_date")
    return uncovered_claims(claims, silver(spark, folder, "policies"))


def policy_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and product, the date ranges between policies when no policy was active."""
    from lakecheck.operators.integrity import coverage_gaps

    return coverage_gaps(silver(spark, folder, "policies"))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customer rows describing the same person within one entity."""
    from lakecheck.operators.integrity import duplicate_groups

    return duplicate_groups(silver(spark, folder, "customer"))


def failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: one row per silver row and row-level stock rule it breaks, stored as a table."""
    from lakecheck.operators import integrity
    from lakecheck.plans.insurance import KEYS, ROW_RULES

    out = None
    for domain in BRONZE:
        part = integrity.failing_rows(silver(spark, folder, domain), domain, ROW_RULES, KEYS[domain],
                                      entities(spark, folder), AS_OF)
        out = part if out is None else out.unionByName(part)
    path = scratch_path(spark, "quarantine")
    out.write.mode("overwrite").partitionBy("domain").parquet(path)
    return spark.read.parquet(path).select("domain", "entity", "check_name", "row_id")


def freshness_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load time, lag in days and staleness for every entity and domain."""
    from lakecheck.operators.integrity import freshness

    return freshness(silvers(spark, folder), entities(spark, folder), AS_OF, 7)


def marketplace_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One sheet per data product with its schema, freshness and quality, published as a catalog table."""
    fields = {domain: table.columns for domain, table in silvers(spark, folder).items()}
    products = R.data_products(freshness_by_source(spark, folder), latest_run(spark, folder), fields)
    return publish_table(spark, "marketplace_catalogue", products)


def policy_term_check(spark: SparkSession, folder: str) -> DataFrame:
    """Policies per entity, product and whole-year term."""
    from lakecheck.operators.integrity import policy_terms

    return policy_terms(silver(spark, folder, "policies"))


FX_PAIRS = {
    "customer": ("annual_premium_local", "annual_premium_eur"),
    "claims": ("claim_amount", "claim_amount_eur"),
    "policies": ("annual_premium", "annual_premium_eur"),
}


def fx_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored euro amounts checked against local amounts converted with the rate table."""
    from lakecheck.operators.integrity import fx_check

    rates = read_table(spark, folder, "fx_rates")
    out = None
    for domain, (local, eur) in FX_PAIRS.items():
        part = fx_check(silver(spark, folder, domain), domain, local, eur, rates)
        out = part if out is None else out.unionByName(part)
    return out


def cross_entity_customer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Group-wide customer view: people linked across entities by their normalised identity."""
    from lakecheck.operators.matching import link_customers

    return link_customers(silver(spark, folder, "customer"))


# ----------------------------------------------------------------------------- profiles and state

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every raw policies column."""
    from lakecheck.operators.profiling import column_profile

    return column_profile(bronze(spark, folder, "policies"))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct counts of every raw policies column."""
    from lakecheck.operators.profiling import approx_distinct

    return approx_distinct(bronze(spark, folder, "policies"))


def approx_premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper quantiles of euro premiums per entity and product."""
    from lakecheck.operators.profiling import approx_quantiles

    return approx_quantiles(silver(spark, folder, "policies"), ["entity", "product_type"], "annual_premium_eur")


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Value frequencies and shares of the categorical claim columns per entity."""
    from lakecheck.operators.profiling import value_frequencies

    return value_frequencies(silver(spark, folder, "claims"), "entity",
                             ["product_type", "claim_type", "status", "currency"])


def _merged_loads(spark: SparkSession, folder: str, domain: str, table: KeyedTable, batches: int = 3) -> DataFrame:
    """Merge the loads of an extract in some batches, which come in no order of time."""
    rows = bronze(spark, folder, domain)
    batch = F.pmod(F.xxhash64("_ingested_at"), F.lit(batches))
    for number in range(batches):
        merged = table.merge(rows.where(batch == number))
    return merged


def _current(spark: SparkSession, folder: str, domain: str, key: str) -> DataFrame:
    return _merged_loads(spark, folder, domain, KeyedTable(spark, scratch_path(spark, f"current-{domain}"), key))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person over all entities, with the policies and claims in force of all their ids."""
    from lakecheck.operators.matching import customer_view

    policies, claims = (
        jobs.clean(domain, latest_per_key(bronze(spark, folder, domain), key), AS_OF, AS_OF)
        for domain, key in (("policies", "policy_id"), ("claims", "claim_id"))
    )
    return customer_view(silver(spark, folder, "customer"), read_table(spark, folder, "customer_links"), policies, claims)


def policy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every policy with the time it was valid, from loads merged into a stored table."""
    table = KeyedTable(spark, scratch_path(spark, "policy-history"), "policy_id", versions_per_key)
    return _merged_loads(spark, folder, "policies", table).where("opens").drop("opens", "_ingested_at")


def current_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy loads merged into a stored current-state table, one row per policy id."""
    return _current(spark, folder, "policies", "policy_id")


def current_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim loads merged into a stored current-state table, one row per claim id."""
    return _current(spark, folder, "claims", "claim_id")


def loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Claims cost against earned premium per entity, product and year, from the current rows."""
    from lakecheck.operators import underwriting

    policies = jobs.clean("policies", current_policies(spark, folder), AS_OF, AS_OF)
    claims = jobs.clean("claims", current_claims(spark, folder), AS_OF, AS_OF)
    return underwriting.loss_ratio(policies, claims, AS_OF.date())


# ----------------------------------------------------------------------------- retrieval

def _kb(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kb_files")


def chunk_kb(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-base files cut into paragraph-packed chunks of at most 600 characters."""
    from lakecheck.operators.retrieval import chunk_table

    return chunk_table(_kb(spark, folder))


def kb_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk, embed and store the knowledge-base index, then rerun in start-up mode (kept)."""
    from lakecheck.operators.retrieval import build_index

    path = scratch_path(spark, "kb-index")
    build_index(spark, _kb(spark, folder), path, rebuild=True)
    return build_index(spark, _kb(spark, folder), path, rebuild=False)


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk texts and question texts embedded with one shared encoder, in one vector space."""
    from lakecheck.operators.retrieval import chunk_table, embed

    chunks = chunk_table(_kb(spark, folder)).select(F.lit("chunk").alias("kind"), F.col("id"), "text")
    qs = read_table(spark, folder, "questions").select(
        F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("id"), "text")
    return embed(chunks.unionByName(qs), "text")


def _vectors(spark: SparkSession, folder: str):
    return read_table(spark, folder, "questions"), read_table(spark, folder, "kb_vectors")


def nearest_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top-4 chunks per question vector by cosine similarity."""
    from lakecheck.operators.retrieval import select_hits, top_k_exact

    qs, kb = _vectors(spark, folder)
    hits = top_k_exact(qs, kb, 4)
    return select_hits(hits, kb).select("question_id", "rank", "chunk_id", "source", "chunk_index", "score")


def approx_nearest_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top-4 chunks per question vector from an inverted-file index."""
    from lakecheck.operators.retrieval import top_k_approx

    qs, kb = _vectors(spark, folder)
    return top_k_approx(qs, kb, 4).select("question_id", "rank", "chunk_id", "score")


def retrieval_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: the retrieval context text, its sorted sources and the hit count."""
    from lakecheck.operators import retrieval

    qs, kb = _vectors(spark, folder)
    hits = retrieval.top_k_exact(qs, kb, 4)
    return retrieval.retrieval_context(qs, hits, kb)


# ----------------------------------------------------------------------------- questions

def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def _terms(spark: SparkSession, folder: str):
    from lakecheck.operators.questions import load_terms

    return load_terms(read_table(spark, folder, "routing_terms"))


def route_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every question routed to sql, rag or hybrid by keyword hits."""
    from lakecheck.operators.questions import route

    return route(_questions(spark, folder), _terms(spark, folder))


def routing_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well keyword routes, alone and with a model's replies, match the routes askers wanted."""
    from lakecheck.operators import questions as Q

    keywords = route_questions(spark, folder)
    final = Q.routes_after_replies(keywords, read_table(spark, folder, "route_replies"))
    return Q.routing_accuracy({"keywords": keywords, "final": final}, read_table(spark, folder, "route_labels"))


def route_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword routes, with the low-confidence ones decided by a language model."""
    from lakecheck.operators import questions as QS

    qs = _questions(spark, folder)
    return QS.route_with_model(QS.route(qs, _terms(spark, folder)), qs)


def extract_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL statement of every model reply, or the fallback query."""
    from lakecheck.operators.questions import extract_sql as extract

    return extract(read_table(spark, folder, "model_replies")).select(
        "reply_id", "question_id", "sql", "used_fallback")


def screen_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Each extracted statement labelled safe to run or not by the read-only screen."""
    from lakecheck.operators.questions import extract_sql as extract
    from lakecheck.operators.questions import is_safe_sql

    ex = extract(read_table(spark, folder, "model_replies"))
    return ex.select("reply_id", "sql", is_safe_sql(F.col("sql")).alias("is_safe"))


def run_screened_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Screened statements run read-only against the check log and the gold tables."""
    from lakecheck.operators import questions as QS

    ex = QS.extract_sql(read_table(spark, folder, "model_replies"))
    safe = ex.filter(QS.is_safe_sql(F.col("sql"))).select("reply_id", "question_id", "sql")
    gold, _ = jobs.publish_gold(spark, silvers(spark, folder), check_log(spark, folder), scratch_path(spark, "gold"))
    views = {"check_log": check_log(spark, folder), **{k: gold[k] for k in jobs.GOLD_TABLES if k in gold}}
    return QS.run_statements(spark, safe, views, scratch_path(spark, "statement-results"))


def question_log_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: latest-run checks filtered by the entity, status and domain it names."""
    from lakecheck.operators.questions import log_filter

    return log_filter(_questions(spark, folder), R.latest_run(check_log(spark, folder)))


def stats_context(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics block of the latest run, overall and per entity."""
    from lakecheck.operators.questions import stats_block

    return stats_block(R.latest_run(check_log(spark, folder)))


def _prompts(spark: SparkSession, folder: str) -> DataFrame:
    from lakecheck.operators import questions as QS
    from lakecheck.operators import retrieval

    qs = _questions(spark, folder)
    kb = read_table(spark, folder, "kb_vectors")
    run = R.latest_run(check_log(spark, folder))
    routes = QS.route_with_model(QS.route(qs, _terms(spark, folder)), qs)
    context = retrieval.retrieval_context(qs, retrieval.top_k_exact(qs, kb, 4), kb)
    return QS.assemble(qs, routes, QS.log_filter(qs, run), QS.stats_block(run), context)


def assemble_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: data and retrieval blocks chosen by its route, then the question."""
    return _prompts(spark, folder)


def batch_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Every assembled prompt answered, with a per-row status."""
    from lakecheck.operators.questions import batch_answer as answer

    return answer(_prompts(spark, folder)).select("question_id", "answer", "status", "error", "provider")


def copilot_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Whole question-answering job over the questions table, with each question's screened SQL."""
    from lakecheck.operators import questions as QS

    answers = QS.batch_answer(_prompts(spark, folder))
    replies = QS.extract_sql(read_table(spark, folder, "model_replies"))
    latest = replies.groupBy("question_id").agg(
        F.max_by(F.struct("sql", "used_fallback"), F.struct("replied_at", "reply_id")).alias("_r"))
    sql = latest.select("question_id", F.col("_r.sql").alias("sql"),
                        QS.is_safe_sql(F.col("_r.sql")).alias("sql_is_safe"))
    return answers.join(sql, "question_id", "left").select(
        "question_id", "strategy", "confidence", "method", "sql", "sql_is_safe", "sources", "n_chunks",
        "answer", "status", "provider")


def nl_to_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A read query per question from a language model, extracted and screened."""
    from lakecheck.operators.questions import nl_to_sql as ask

    return ask(_questions(spark, folder))


# ----------------------------------------------------------------------------- sources and sinks

DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _derby_url() -> str:
    """A private in-process database (embedded, in memory: no server and no port)."""
    import uuid

    return f"jdbc:derby:memory:lakecheck{uuid.uuid4().hex[:12]};create=true"


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The customer extract written as header CSV to a fresh folder and read back unchanged."""
    from lakecheck.sources import files

    raw = bronze(spark, folder, "customer")
    path = scratch_path(spark, "customer-csv")
    files.csv_sink(raw, path)
    return files.csv_scan(spark, path, raw.columns)


# ----------------------------------------------------------------------------- planted defects

# Defects planted into the claims extract: rule, corruption, share of rows.
PLANTED_CLAIM_DEFECTS = [
    ("claims_completeness_id", "null", "claim_id", 0.02),
    ("claims_amount_positive", "negate", "claim_amount", 0.05),
    ("claims_status_valid", "constant", "status", 0.03),
    ("claims_date_coherence", "days_before", "declaration_date", 0.04),
]
