"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the
folder (``<data_dir>/<table>.parquet``) and returns the result DataFrame
without collecting it.  Parameters that a job fixes (universe size, marker,
k, month) are the defaults of the production runs and are stated at the top
of this module; the operators themselves take them as arguments.

Jobs that write (exports, table replacement) stage their output below the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators import approx, cohorts, quality, ranking, stats
from cohortscan.operators.apriori import frequent_combinations
from cohortscan.operators.campaign import plan_campaign
from cohortscan.operators.contributing import contributing_combinations
from cohortscan.operators.dense import dense_quad_sums
from cohortscan.operators.matched import tag_effects
from cohortscan.operators.model import tag_outcome_model as fit_tag_model
from cohortscan.operators.significance import significant_combinations as test_combinations
from cohortscan.operators.targeting import best_carried_quad
from cohortscan.plans import monthly
from cohortscan.session import scratch_path
from cohortscan.sources import lines as line_src
from cohortscan.sources import synthetic, tables
from cohortscan.sources.files import read_table

log = logging.getLogger(__name__)

# Universe of analysed tags and the main job's marker tag.
DIMENSION = 100
MARKER = 800
# Combination and mask used by the single-cohort checks.
COHORT = (3, 7, 12)
MASK = (3, 7, 12, 15, 800)
MASK_HITS = 4
# Report sizes and thresholds.
TOP_K = 10
MIN_USERS = 30
RECONCILE_MONTH = "202301"
RECONCILE_DIMENSION = 20
LOOKUP_NAME = "active_diner_96"
USER_NAME = "GuestUser0"
GRACE_DAYS = 7
FALSE_SHARE = 0.05
# A step of a campaign reaches at least one in so many users.
CAMPAIGN_ONE_IN = 100
APRIORI_SHARE = 0.01
HEAVY_PHI = 0.01
HEAVY_EPS = 0.002
SAMPLE_FRACTION = 0.25
SEED = 42


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_users")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "combo_history")


# --- combination sums over typed users -------------------------------------

def triple_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, users and outcome total of every carried triple."""
    return stats.triple_report(_users(spark, data_dir), DIMENSION)


def quad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, users and outcome total of every carried plain quad."""
    return stats.quad_report(_users(spark, data_dir), DIMENSION)


def marker_quad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, 4-tag sums under the marker rule."""
    return stats.marker_quad_report(_users(spark, data_dir), DIMENSION, MARKER)


def combination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result: per month, triple and plain quad sums."""
    return stats.combination_report(_users(spark, data_dir), DIMENSION)


def combination_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result with key size and outcome per user."""
    return stats.combination_scores(_users(spark, data_dir), DIMENSION)


def tag_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and tag, users, outcome total and mean outcome."""
    return stats.tag_support(_users(spark, data_dir))


def expansion_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the user-combination pairs the sums must cover."""
    return stats.expansion_workload(_users(spark, data_dir), DIMENSION)


def marker_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the marker rule and a plain quad count disagree."""
    return monthly.marker_audit(_users(spark, data_dir), DIMENSION, MARKER)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple users and scores against the previous calendar month."""
    return monthly.month_over_month(_users(spark, data_dir), DIMENSION)


# --- rankings ---------------------------------------------------------------

def _quads(spark, data_dir, by=("dt",)):
    return stats.quad_stats(_users(spark, data_dir), DIMENSION, by)


def _ranked_columns(df: DataFrame, by) -> DataFrame:
    return ranking.with_key(df).select(*by, "zuhe", "sumfx", "sumzx", "score")


def best_quad_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the quad with the highest outcome per user."""
    best = ranking.best_per_group(_quads(spark, data_dir), ("dt",))
    return _ranked_columns(best, ["dt"])


def best_triple_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the triple with the highest outcome per user."""
    t = stats.triple_stats(_users(spark, data_dir), DIMENSION)
    return _ranked_columns(ranking.best_per_group(t, ("dt",)), ["dt"])


def best_quad_per_lead_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and leading tag, the best quad."""
    best = ranking.with_key(ranking.best_per_group(_quads(spark, data_dir), ("dt", "a")))
    return best.select("dt", F.col("a").cast("int").alias("lead"), "zuhe", "sumfx", "sumzx", "score")


def min_support_best_quad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the best quad among those carried by enough users."""
    q = _quads(spark, data_dir).where(F.col("sumzx") >= MIN_USERS)
    return _ranked_columns(ranking.best_per_group(q, ("dt",)), ["dt"])


def top_k_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k best quads over all users pooled together."""
    top = ranking.top_combinations(_quads(spark, data_dir, by=()), TOP_K, ())
    return ranking.with_key(top).select("rank", "zuhe", "sumfx", "sumzx", "score")


def top_k_quads_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the k best quads."""
    top = ranking.top_combinations(_quads(spark, data_dir), TOP_K, ("dt",))
    return ranking.with_key(top).select("dt", "rank", "zuhe", "sumfx", "sumzx", "score")


def next_month_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with the best quad of the month before that it carries, among
    quads with enough users."""
    q = ranking.scored(_quads(spark, data_dir)).where((F.col("sumzx") >= MIN_USERS) & (F.col("score") > 0))
    best = best_carried_quad(_users(spark, data_dir), q.withColumn("dt", monthly.next_month("dt")), DIMENSION)
    return ranking.with_key(best).select("dt", "id", "fx", "zuhe", "score")


def significant_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples and quads whose users do better than chance explains, over all
    months."""
    return test_combinations(_users(spark, data_dir), DIMENSION, FALSE_SHARE)


def contributing_tag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples and quads in which no tag could be left out, over all months."""
    return contributing_combinations(_users(spark, data_dir), DIMENSION, MIN_USERS, FALSE_SHARE)


def tag_effect_matched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, outcomes with and without it between users alike in all other tags."""
    return tag_effects(_users(spark, data_dir), DIMENSION)


def campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, quads to address one after the other, each the best among users not
    yet reached."""
    return plan_campaign(_users(spark, data_dir), scratch_path(spark, "campaign-users"), DIMENSION, CAMPAIGN_ONE_IN)


def named_top_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the k best quads with the dictionary names of their tags."""
    top = ranking.top_combinations(_quads(spark, data_dir), TOP_K, ("dt",))
    top = ranking.with_key(top).select("dt", "rank", "zuhe", "score", "sumzx", "a", "b", "c", "d")
    names = read_table(spark, data_dir, "tag_dict").select(
        F.col("id").cast("int").alias("tag"), "name")
    return ranking_names(top, names)


def ranking_names(top: DataFrame, names: DataFrame) -> DataFrame:
    """Attach names to the four tags of each ranked quad, in key order; a
    tag missing from the dictionary gives a null name.  The ranked side is
    k rows per month; the dictionary side is joined by tag id."""
    slots = top.select("dt", "rank", "zuhe", "score", "sumzx",
                       F.posexplode(F.array("a", "b", "c", "d")).alias("pos", "tag"))
    named = slots.join(names, "tag", "left")
    grouped = named.groupBy("dt", "rank", "zuhe", "score", "sumzx").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_n"))
    return grouped.select("dt", "rank", "zuhe", "score", "sumzx",
                          F.transform("_n", lambda s: s["name"]).alias("names"))


def best_extension_per_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every triple, the fourth tag giving the best quad."""
    ext = ranking.best_extension(_quads(spark, data_dir), ("dt",))
    return ext.select("dt", F.concat_ws("_", "a", "b", "c").alias("prefix"),
                      F.concat_ws("_", "a", "b", "c", "d").alias("zuhe"),
                      "sumfx", "sumzx", "score")


def best_quad_after_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running best quad after each triple prefix, per month and lead tag."""
    ext = ranking.best_extension(_quads(spark, data_dir), ("dt",))
    run = ranking.running_best(ext, ("dt",))
    return run.select("dt", "prefix", "zuhe", "sumfx", "sumzx", "score")


def history_best_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month, the best-scoring 4-tag row of the result table."""
    best = ranking.best_stored_quad(_history(spark, data_dir))
    return best.select("dt", "zuhe", "sumfx", "sumzx", "score")


# --- cohorts and the containment join ---------------------------------------

def combination_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying every tag of the cohort combination."""
    return cohorts.cohort(_users(spark, data_dir), COHORT)


def exact_mask_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying exactly m members of the mask."""
    return cohorts.match_exactly(_users(spark, data_dir), MASK, MASK_HITS)


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, rows carrying every tag of the cohort combination."""
    return cohorts.cohort_size(_users(spark, data_dir), COHORT)


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate 3-tag key over the dictionary's ids in 1..D."""
    return cohorts.candidate_keys(read_table(spark, data_dir, "tag_dict"), DIMENSION, 3)


def candidate_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate 4-tag key over the dictionary's ids in 1..D."""
    return cohorts.candidate_keys(read_table(spark, data_dir, "tag_dict"), DIMENSION, 4)


def combination_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user row paired with every triple it carries."""
    m = cohorts.user_combinations(_users(spark, data_dir), DIMENSION, 3)
    return m.select("dt", "zuhe", "id", "fx")


def quad_extension_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triple match extended by every further tag of the same user."""
    m = cohorts.user_combinations(_users(spark, data_dir), DIMENSION, 3, with_rest=True)
    return cohorts.extend_matches(m).select("dt", "zuhe", "id", "fx")


# --- typed users and the stored table -----------------------------------------

def typed_user_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and failing typed user rows written to two tables; returns the
    failing ones with the reason."""
    return tables.write_split(quality.mark_users(_users(spark, data_dir)), quality.split_marked,
                              scratch_path(spark, "checked-users"))


def normalize_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct tag sets with unit weight, one row per user row."""
    return quality.normalize_users(_users(spark, data_dir))


def restrict_tag_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag sets limited to the analysed universe 1..D."""
    return quality.restrict_users(_users(spark, data_dir), DIMENSION)


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored result table without exact repeated rows."""
    return quality.dedup_history(_history(spark, data_dir))


def history_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month, rows, distinct rows and key shapes."""
    return quality.history_summary(_history(spark, data_dir))


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and quarantined stored rows written to two tables; returns the
    quarantined ones with the reason."""
    return tables.write_split(quality.mark_history(_history(spark, data_dir)), quality.split_history,
                              scratch_path(spark, "checked-history"))


def history_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys split back into integer tags."""
    return quality.parse_history_keys(_history(spark, data_dir))


def result_table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored months, keeping the key and the outcome total."""
    return _history(spark, data_dir).select("zuhe", "sumfx")


def stored_month_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored month against a recomputation from typed users."""
    return monthly.reconcile_month(_history(spark, data_dir), _users(spark, data_dir),
                                   RECONCILE_MONTH, RECONCILE_DIMENSION)


# --- raw lines ---------------------------------------------------------------

def parse_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users of every valid raw line (malformed lines left out)."""
    return line_src.parse_user_lines(_lines(spark, data_dir), on_error="drop")


def user_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users and malformed raw lines written to two tables; returns
    the malformed lines with the reason."""
    return tables.write_split(line_src.line_fields(_lines(spark, data_dir)), line_src.split_lines,
                              scratch_path(spark, "checked-lines"))


def input_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, valid, malformed and repeated lines."""
    return line_src.input_quality(_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived after their month's deadline."""
    return line_src.late_lines(_lines(spark, data_dir), GRACE_DAYS)


def _line_users(spark, data_dir):
    return line_src.parse_user_lines(_lines(spark, data_dir), on_error="drop")


def best_quad_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of raw lines, the quad with the highest outcome per user."""
    q = stats.quad_stats(_line_users(spark, data_dir), DIMENSION)
    return _ranked_columns(ranking.best_per_group(q, ("dt",)), ["dt"])


def best_marker_quad_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of raw lines, the marker-rule quad with the highest outcome per user."""
    q = stats.marker_quad_stats(_line_users(spark, data_dir), DIMENSION, MARKER)
    return _ranked_columns(ranking.best_per_group(q, ("dt",)), ["dt"])


def best_quad_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search's trail of improving quads per month and leading tag."""
    q = stats.quad_stats(_line_users(spark, data_dir), DIMENSION)
    trail = ranking.with_key(ranking.improvement_trail(q, ("dt",)))
    return trail.select("dt", F.col("lead").cast("int"), "zuhe", "sumfx", "sumzx", "score")


def late_line_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored sum that lines after their month's deadline change."""
    table = scratch_path(spark, "t").rsplit("-", 1)[-1]
    return monthly.correct_late_months(
        spark, _lines(spark, data_dir), f"corrected_{table}", scratch_path(spark, "late-sums"),
        GRACE_DAYS, DIMENSION, MARKER, location=scratch_path(spark, "corrected"))


# --- writers -------------------------------------------------------------------

def users_export_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users exported as text lines, one folder per month, read back.
    Logs how many rows were left out for a null outcome."""
    out = scratch_path(spark, "users-export")
    left_out = tables.export_users_by_month(_users(spark, data_dir), out)
    log.info("%d users without an outcome were left out of the export", left_out)
    return tables.read_exported_lines(spark, out)


def result_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table written as delimited text per month, read back."""
    out = scratch_path(spark, "delimited-export")
    tables.write_delimited(_history(spark, data_dir).select("zuhe", "sumfx", "sumzx", "dt"), out)
    return tables.read_delimited(spark, out)


def result_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result replacing a whole unpartitioned table."""
    name = "combination_results_" + scratch_path(spark, "t").rsplit("-", 1)[-1]
    report = stats.combination_report(_users(spark, data_dir), DIMENSION) \
        .select("zuhe", "sumfx", "sumzx", "dt")
    tables.replace_table(report, name, location=scratch_path(spark, name))
    return spark.table(name)


def mock_user_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mock users, one per customer row."""
    return synthetic.generate_users(read_table(spark, data_dir, "customer"), seed=SEED)


def mock_user_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mock users written as text lines and read back."""
    out = scratch_path(spark, "mock-users")
    users = synthetic.generate_users(read_table(spark, data_dir, "customer"), seed=SEED)
    synthetic.write_users(users, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def trial_run(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Write users with very many tags as text lines, read them back and find
    their best quad."""
    out = scratch_path(spark, "trial-users")
    synthetic.write_users(users, out)
    sums = dense_quad_sums(line_src.read_user_file(spark, out), DIMENSION)
    return ranking.with_key(ranking.top_combinations(sums)).select("zuhe", "sumfx", "sumzx", "score")


def mock_workload_best_quad(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best quad of mock users with hundreds of tags each, one per customer."""
    return trial_run(spark, synthetic.keyed_users(read_table(spark, data_dir, "customer"), "c_custkey", seed=SEED))


def catalog_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog check: register the dictionary, list the tables, look up a
    name exactly and log how many rows carry it."""
    view = "tag_dict"
    read_table(spark, data_dir, "tag_dict").createOrReplaceTempView(view)
    visible = [t.name for t in spark.catalog.listTables()]
    if view not in visible:
        raise RuntimeError("tag dictionary view is not visible in the catalog")
    matching = cohorts.count_matching(spark.table(view), F.col("name") == LOOKUP_NAME)
    log.info("%d tags are named %s", matching.collect()[0]["n"], LOOKUP_NAME)
    return cohorts.lookup(spark.table(view), "name", LOOKUP_NAME, ["id", "name"])


def user_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many delivered rows carry one exact user name, over all months."""
    found = cohorts.count_matching(read_table(spark, data_dir, "tag_users"), F.col("id") == USER_NAME)
    return found.select(F.lit(USER_NAME).alias("id"), "n")


# --- estimates, frequent sets and the outcome model ---------------------------

def approx_distinct_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, an estimate of the number of distinct carried quads."""
    return approx.distinct_combinations(_users(spark, data_dir), DIMENSION, 4)


def approx_tags_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, approximate quantiles of analysed tags per user."""
    return approx.tags_per_user_quantiles(_users(spark, data_dir), DIMENSION)


def approx_heavy_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, quads carried by at least a share of users."""
    return approx.heavy_combinations(_users(spark, data_dir), DIMENSION, 4, HEAVY_PHI, HEAVY_EPS)


def sampled_quad_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, quad scores estimated from a random sample of users."""
    return approx.sampled_scores(_users(spark, data_dir), DIMENSION, SAMPLE_FRACTION, SEED)


def apriori_frequent_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, every set of 1 to 4 tags carried by at least a share of users."""
    return frequent_combinations(_users(spark, data_dir), DIMENSION, APRIORI_SHARE, 4)


def tag_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights of a model predicting the outcome from tag sets."""
    return fit_tag_model(_users(spark, data_dir), DIMENSION, seed=SEED)

