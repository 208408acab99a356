"""Jobs over a folder of delivered tables.

Every function takes a session and the folder holding ``usage_reports``,
``title_lookup``, ``song_codes`` and ``matched_sample`` as Parquet, loads the
tables it needs with the loaders' rules (schema check, trimmed text) and
returns the job's result as a DataFrame.  Nothing is collected: the caller
decides how to run or store the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuelink.functions import text
from cuelink.operators import (
    analytics, approx, blocking, evaluation, graph, learning, matching, quality, recovery, statements,
)
from cuelink.operators.frames import materialize
from cuelink.plans import incremental, linkage
from cuelink.streaming import jobs as streams
from cuelink.session import work_dir
from cuelink.sources import tables as src
from cuelink.sources.schemas import ID
from cuelink.sources.versions import VersionedTable


def load(spark: SparkSession, root: str, name: str, position: bool = False, spread: bool = True) -> DataFrame:
    """One delivered table of ``root``, loaded (report lines spread over the cores unless told otherwise)."""
    raw = src.read_table(spark, src.table_path(root, name), position=position)
    if name == "usage_reports" and spread:
        raw = src.spread(raw)
    return src.LOADERS[name](raw)


def linkage_inputs(spark: SparkSession, root: str, position: bool = False, spread: bool = False):
    """Loaded report lines, title index and catalog.

    Lines are spread only for jobs that key every line: the others key the
    distinct titles, which a shuffle has spread by then.
    """
    return (
        load(spark, root, "usage_reports", position=position, spread=spread),
        load(spark, root, "title_lookup"),
        load(spark, root, "song_codes"),
    )


# Ingestion ------------------------------------------------------------------


def load_usage_reports(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "usage_reports")


def load_title_lookup(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "title_lookup")


def load_song_codes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "song_codes")


def load_matched_sample(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "matched_sample")


# Normalisation -----------------------------------------------------------


def repair_mojibake(spark: SparkSession, root: str) -> DataFrame:
    """Report titles with mis-encoded letters repaired."""
    reports = load(spark, root, "usage_reports")
    return reports.select(ID, "input_title", text.repair_mojibake("input_title").alias("repaired_title"))


def title_key(spark: SparkSession, root: str) -> DataFrame:
    """Every report line's title with its blocking key."""
    reports = load(spark, root, "usage_reports")
    return reports.select(ID, "input_title", text.title_key("input_title").alias("my_lookup_key"))


def title_stage_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct report title after each stage of the key rules."""
    titles = load(spark, root, "usage_reports").select("input_title").where(F.col("input_title").isNotNull()).distinct()
    stages = text.title_key_stages("input_title")
    return titles.select("input_title", *[c.alias(name) for name, c in stages])


def repair_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    """The title index with digit pairs turned back into letters."""
    return blocking.repaired_lookup(load(spark, root, "title_lookup")).select(
        "lookup_key", "lookup_song_code", "lookup_writers", "usage_count"
    )


def clean_input_writers(spark: SparkSession, root: str) -> DataFrame:
    reports = load(spark, root, "usage_reports")
    return reports.select(ID, "input_writers", text.clean_input_writers("input_writers").alias("cleaned_writers"))


def tokenize_catalog_writers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (code, writer token) pairs of the catalog."""
    return analytics.song_tokens(load(spark, root, "song_codes"))


def normalize_song_code(spark: SparkSession, root: str) -> DataFrame:
    codes = load(spark, root, "song_codes").select("database_song_code").distinct()
    return codes.select("database_song_code", text.short_song_code("database_song_code").alias("short_code"))


# Blocking and matching ------------------------------------------------------


def block_candidates(spark: SparkSession, root: str) -> DataFrame:
    reports, lookup, _ = linkage_inputs(spark, root, spread=True)
    return blocking.block_candidates(reports, lookup)


def attach_catalog(spark: SparkSession, root: str) -> DataFrame:
    reports, lookup, catalog = linkage_inputs(spark, root, spread=True)
    return blocking.attach_catalog(blocking.block_candidates(reports, lookup), catalog)


def writer_score(spark: SparkSession, root: str) -> DataFrame:
    return matching.writer_scores(*linkage_inputs(spark, root, spread=True))


def title_distance(spark: SparkSession, root: str) -> DataFrame:
    return matching.title_distances(*linkage_inputs(spark, root, spread=True))


def best_match(spark: SparkSession, root: str) -> DataFrame:
    return matching.best_match(*linkage_inputs(spark, root))


def keep_max_score(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate song with its id's highest writer score."""
    return matching.top_scored_candidates(*linkage_inputs(spark, root))


def ambiguous_matches(spark: SparkSession, root: str) -> DataFrame:
    return matching.ambiguous_matches(*linkage_inputs(spark, root))


def tied_candidates(spark: SparkSession, root: str) -> DataFrame:
    return matching.tied_candidates(*linkage_inputs(spark, root))


def match_margin(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_margin(*linkage_inputs(spark, root))


def writer_match_explain(spark: SparkSession, root: str) -> DataFrame:
    return matching.writer_match_explain(*linkage_inputs(spark, root))


def match_records(spark: SparkSession, root: str) -> DataFrame:
    reports, lookup, catalog = linkage_inputs(spark, root, position=True)
    return linkage.match_records(reports, lookup, catalog, load(spark, root, "matched_sample"))


def song_match_job(spark: SparkSession, root: str) -> DataFrame:
    """The file-to-file job, writing its report under the shared folder."""
    output = work_dir(spark, "song_match_job") + "/report"
    return linkage.song_match_job(spark, src.delivered_locations(root), output)


# Evaluation against the hand-matched sample ---------------------------------


def _winners_and_sample(spark: SparkSession, root: str):
    return matching.winners(*linkage_inputs(spark, root)), load(spark, root, "matched_sample")


def gold_agreement_flags(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.gold_agreement_flags(*_winners_and_sample(spark, root))


def _sampled_winners_and_sample(spark: SparkSession, root: str):
    """Winners of the sample's ids alone: the rest of the reports is never linked."""
    reports, lookup, catalog = linkage_inputs(spark, root)
    sample = load(spark, root, "matched_sample")
    return matching.winners(evaluation.sampled(reports, sample), lookup, catalog), sample


def gold_accuracy_summary(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.gold_accuracy_summary(*_sampled_winners_and_sample(spark, root))


def gold_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.gold_disagreements(*_sampled_winners_and_sample(spark, root))


def wrong_match_causes(spark: SparkSession, root: str) -> DataFrame:
    """The step at which the linkage lost the right song of each missed sample row."""
    reports, lookup, catalog = linkage_inputs(spark, root)
    sample = load(spark, root, "matched_sample")
    candidates = materialize(matching.scored_candidates(evaluation.sampled(reports, sample), lookup, catalog))
    return evaluation.wrong_match_causes(matching.pick_winners(candidates), candidates, catalog, sample)


def gold_key_fidelity(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.gold_key_fidelity(load(spark, root, "matched_sample"))


# Data quality -----------------------------------------------------------------


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A delivered table as stored: not trimmed, not renamed."""
    return src.read_table(spark, src.table_path(root, name))


def validate_usage_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report line with its reject reason; good lines and set-aside lines
    are stored as two tables (``clean`` and ``quarantine``) under the shared folder."""
    checked = quality.validate_usage_reports(load(spark, root, "usage_reports"))
    outcome = F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine")
    stored = src.store_table(
        checked.withColumn("outcome", outcome), work_dir(spark, "validated_reports"), ["outcome"]
    )
    return stored.select(*quality.REPORT_COLUMNS, "reject_reason")


def dedup_usage_reports(spark: SparkSession, root: str) -> DataFrame:
    """One current line per report id, stored as a table keyed by id."""
    current = quality.current_lines(load(spark, root, "usage_reports"))
    return src.store_table(current, work_dir(spark, "current_reports"))


def duplicate_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report_lines(raw(spark, root, "usage_reports"))


def conflicting_report_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_report_ids(load(spark, root, "usage_reports"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile({name: raw(spark, root, name) for name in src.TABLE_NAMES})


def orphan_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_lookup_codes(load(spark, root, "title_lookup"), load(spark, root, "song_codes"))


def catalog_codes_without_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_codes_without_key(load(spark, root, "title_lookup"), load(spark, root, "song_codes"))


def lookup_key_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.lookup_key_drift(load(spark, root, "title_lookup"), load(spark, root, "song_codes"))


def catalog_duplicate_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_duplicate_codes(load(spark, root, "song_codes"))


def title_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.title_key_collisions(load(spark, root, "song_codes"))


def near_miss_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.near_miss_keys(load(spark, root, "usage_reports"), load(spark, root, "title_lookup"))


def block_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.block_size_profile(load(spark, root, "usage_reports"), load(spark, root, "title_lookup"))


def hot_keys_top(spark: SparkSession, root: str) -> DataFrame:
    return quality.hot_keys_top(load(spark, root, "usage_reports"), load(spark, root, "title_lookup"))


def daily_report_volume(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_report_volume(load(spark, root, "usage_reports"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_arrival_profile(load(spark, root, "usage_reports"))


# Play analytics -----------------------------------------------------------------


def matched_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every id's current line beside its best-match song and similarity."""
    return analytics.current_lines_with_match(*linkage_inputs(spark, root))


def unmatched_reports(spark: SparkSession, root: str) -> DataFrame:
    reports, lookup, catalog = linkage_inputs(spark, root)
    return matching.unmatched_reports(reports, lookup, catalog)


def recover_unmatched_reports(spark: SparkSession, root: str) -> DataFrame:
    """A song for ids that the index left without one: a near title and a matching writer."""
    found = recovery.recover_unmatched(*linkage_inputs(spark, root))
    return found.select(
        ID, "input_title", "database_song_code", "database_song_title", "database_song_writers",
        "similarity", "distance", "key_distance",
    )


def monthly_usage_statement(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Plays per licensee, month of play and song, stored by month.

    Under ``output``, rejected lines go to ``quarantine`` with their reason and
    the statement to ``statement``.  Both are versioned tables: a rerun writes
    new versions whole and then replaces the current ones in one step.
    """
    reports, lookup, catalog = linkage_inputs(spark, root)
    output = output or work_dir(spark, "monthly_usage_statement")
    rejected = statements.rejected_lines(reports)
    VersionedTable(spark, f"{output}/quarantine", rejected.schema).write(rejected, "rejected")
    found = statements.monthly_statement(reports, lookup, catalog)
    return VersionedTable(spark, f"{output}/statement", found.schema).write(found, "statement", ("month",))


def statement_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """What late and corrected lines changed in the statement months closed by October 2025."""
    return statements.statement_adjustments(*linkage_inputs(spark, root), incremental.DEFAULT_CUTOFF)


def matched_plays_by_song(spark: SparkSession, root: str) -> DataFrame:
    return analytics.matched_plays_by_song(matched_current_lines(spark, root))


def plays_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_rollup(matched_current_lines(spark, root))


def top_songs_per_licensee(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_songs_per_licensee(matched_current_lines(spark, root))


def match_quality_by_licensee(spark: SparkSession, root: str) -> DataFrame:
    return analytics.match_quality_by_licensee(matched_current_lines(spark, root))


def match_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.match_rate_by_month(matched_current_lines(spark, root))


def unidentified_titles_top(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unidentified_titles_top(matched_current_lines(spark, root))


def writer_play_totals(spark: SparkSession, root: str) -> DataFrame:
    tokens = analytics.song_tokens(load(spark, root, "song_codes"))
    return analytics.writer_play_totals(matched_current_lines(spark, root), tokens)


def licensee_key_drift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.licensee_key_drift(load(spark, root, "usage_reports"), load(spark, root, "title_lookup"))


def writer_token_index(spark: SparkSession, root: str) -> DataFrame:
    return analytics.writer_token_index(load(spark, root, "song_codes"))


def build_title_index(spark: SparkSession, root: str) -> DataFrame:
    """Our own key-to-code index of the catalog, stored as a table."""
    index = analytics.build_title_index(load(spark, root, "song_codes"))
    return src.store_table(index, work_dir(spark, "title_index"))


# Keeping the match table current ------------------------------------------------


def merge_match_results(spark: SparkSession, root: str) -> DataFrame:
    """Build the match table from earlier lines, then upsert the later ones."""
    reports, lookup, catalog = linkage_inputs(spark, root)
    path = work_dir(spark, "match_table") + "/table"
    return incremental.merge_match_results(spark, reports, lookup, catalog, path)


def match_table_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Which song each id had from when to when; ``table`` names the folder of an earlier run to go on with."""
    table = table or work_dir(spark, "match_table_history")
    return incremental.match_table_history(spark, *linkage_inputs(spark, root), table)


def match_result_changes(spark: SparkSession, root: str) -> DataFrame:
    return incremental.match_result_changes(*linkage_inputs(spark, root))


# Approximate summaries ---------------------------------------------------------


def approx_distinct_keys_per_licensee(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_keys_per_licensee(load(spark, root, "usage_reports"))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    matched = matching.best_match(*linkage_inputs(spark, root)).where(F.col("database_song_code").isNotNull())
    return approx.approx_distance_quantiles(matched)


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_keys(load(spark, root, "usage_reports"))


def sample_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """About one per cent of every licensee's matched ids, drawn at random.

    Ids are drawn first, so that only theirs are looked up with all columns.
    """
    reports, lookup, catalog = linkage_inputs(spark, root)
    matched = analytics.current_lines_with_match(reports, lookup, catalog).where(F.col("database_song_code").isNotNull())
    picked = materialize(approx.sample_match_audit(materialize(matched.select(ID, "licensee"))))
    drawn = picked.withColumnRenamed(ID, "_drawn")
    lines = materialize(reports.select(ID, "input_title", "input_writers", "received_at").join(
        drawn.select("_drawn"), F.col(ID) == F.col("_drawn"), "left_semi"))
    win = matching.best_match(lines, lookup, catalog)
    return win.join(drawn, win[ID] == drawn["_drawn"]).select(
        "licensee", ID, "input_title", "database_song_code", "database_song_title", "similarity", "distance"
    )


def approx_similar_catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_similar_catalog_titles(load(spark, root, "song_codes"))


# Graphs of the catalog ---------------------------------------------------------


def catalog_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graph.catalog_duplicate_clusters(load(spark, root, "title_lookup"), load(spark, root, "song_codes"))


def writer_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.writer_collaboration_components(load(spark, root, "song_codes"))


# Learning from the hand-matched sample --------------------------------------------


def match_acceptance_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """How likely each id's song is right; the model and its quality are stored under ``model_dir``."""
    reports, lookup, catalog = linkage_inputs(spark, root)
    model_dir = model_dir or work_dir(spark, "acceptance_model")
    return learning.match_acceptance_model(reports, lookup, catalog, load(spark, root, "matched_sample"), model_dir)


def match_acceptance_quality(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How well that model judges ids it did not see; the judged rows are stored under ``folder``."""
    reports, lookup, catalog = linkage_inputs(spark, root)
    folder = folder or work_dir(spark, "acceptance_quality")
    return learning.match_acceptance_quality(reports, lookup, catalog, load(spark, root, "matched_sample"), folder)


def learn_score_weights(spark: SparkSession, root: str) -> DataFrame:
    reports, lookup, catalog = linkage_inputs(spark, root)
    return learning.learn_score_weights(reports, lookup, catalog, load(spark, root, "matched_sample"))


# Streaming ---------------------------------------------------------------------
#
# A job given the ``work`` folder of an earlier run resumes where that run stopped.


def stream_keyed_reports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    source = src.table_path(root, "usage_reports")
    return streams.stream_keyed_reports(spark, source, work or work_dir(spark, "stream_keyed_reports"))


def stream_dedup_reports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    source = src.table_path(root, "usage_reports")
    return streams.stream_dedup_reports(spark, source, work or work_dir(spark, "stream_dedup_reports"))


def stream_match_reports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    source = src.table_path(root, "usage_reports")
    lookup, catalog = load(spark, root, "title_lookup"), load(spark, root, "song_codes")
    return streams.stream_match_reports(spark, source, lookup, catalog, work or work_dir(spark, "stream_match_reports"))


def stream_daily_plays(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    source = src.table_path(root, "usage_reports")
    return streams.stream_daily_plays(spark, source, work or work_dir(spark, "stream_daily_plays"))


def stream_delivery_sessions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    source = src.table_path(root, "usage_reports")
    return streams.stream_delivery_sessions(spark, source, work or work_dir(spark, "stream_delivery_sessions"))
