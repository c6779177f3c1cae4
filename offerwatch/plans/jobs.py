"""Every campaign query as a job over the feeds in a folder.

Each job takes the Spark session and the folder holding the five feeds
(``<folder>/<table>.parquet``), reads only the feeds it needs and returns the result as a
DataFrame. Jobs whose purpose includes keeping a table write it under the session's output
folder (`offerwatch.config.output_root`) and return it read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from offerwatch.config import output_root
from offerwatch.operators import (
    backlog,
    campaigns,
    contacts,
    decisions,
    follow_up,
    funnel,
    letters,
    limits,
    monitor,
    notes,
    offer_test,
    orphans,
    paths,
    preview,
    propensity,
    quality,
    response,
    shifts,
    sketches,
    smoothing,
    waiting,
)
from offerwatch.plans import audit_run, incremental
from offerwatch.plans.writing import scratch_table, write_table
from offerwatch.sources import curated, read_table
from offerwatch.streaming import calls as stream_calls
from offerwatch.streaming import decisions as stream_decisions
from offerwatch.streaming import feeds
from offerwatch.streaming import monitor as stream_monitor


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# -- previews ---------------------------------------------------------------------------------

def preview_base(spark: SparkSession, folder: str) -> DataFrame:
    return preview.preview(read_table(spark, folder, "base"))


def preview_call_record(spark: SparkSession, folder: str) -> DataFrame:
    return preview.preview(read_table(spark, folder, "call_record"))


def preview_change_record(spark: SparkSession, folder: str) -> DataFrame:
    return preview.preview(read_table(spark, folder, "change_record"))


def preview_decision(spark: SparkSession, folder: str) -> DataFrame:
    return preview.preview(read_table(spark, folder, "decision"))


def preview_letter(spark: SparkSession, folder: str) -> DataFrame:
    return preview.preview(read_table(spark, folder, "letter"))


# -- response ---------------------------------------------------------------------------------

def daily_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    return response.daily_call_volume(read_table(spark, folder, "call_record"))


def daily_responders(spark: SparkSession, folder: str) -> DataFrame:
    return response.daily_responders(read_table(spark, folder, "call_record"))


def campaign_population(spark: SparkSession, folder: str) -> DataFrame:
    return response.campaign_population(read_table(spark, folder, "base"))


def daily_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    return response.daily_response_rate(*_t(spark, folder, "call_record", "base"))


def cumulative_responders(spark: SparkSession, folder: str) -> DataFrame:
    return response.cumulative_responders(read_table(spark, folder, "call_record"))


def calls_by_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    return response.calls_by_channel_day(read_table(spark, folder, "call_record"))


def late_call_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return response.late_call_arrivals(read_table(spark, folder, "call_record"))


def call_frequency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return response.call_frequency_distribution(read_table(spark, folder, "call_record"))


def top_callers(spark: SparkSession, folder: str) -> DataFrame:
    return response.top_callers(*_t(spark, folder, "call_record", "base"))


# -- decisions --------------------------------------------------------------------------------

def decision_share(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.decision_share(read_table(spark, folder, "decision"))


def decision_share_of_base(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.decision_share_of_base(*_t(spark, folder, "decision", "base"))


def decision_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.decision_coverage(*_t(spark, folder, "base", "decision"))


def approval_decline_rates(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.approval_decline_rates(read_table(spark, folder, "decision"))


def undecided_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.undecided_accounts(*_t(spark, folder, "base", "decision"))


def daily_decisions_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.daily_decisions_by_status(read_table(spark, folder, "decision"))


def repeated_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.repeated_decisions(read_table(spark, folder, "decision"))


# -- limits -----------------------------------------------------------------------------------

def limit_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return limits.limit_mismatches(*_t(spark, folder, "base", "decision", "change_record"))


def limit_mismatch_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return limits.limit_mismatch_amounts(*_t(spark, folder, "base", "decision", "change_record"))


def unapplied_limit_changes(spark: SparkSession, folder: str) -> DataFrame:
    return limits.unapplied_limit_changes(*_t(spark, folder, "base", "decision", "change_record"))


def limit_increase_totals(spark: SparkSession, folder: str) -> DataFrame:
    return limits.limit_increase_totals(*_t(spark, folder, "base", "decision", "change_record"))


def mismatch_direction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return limits.mismatch_direction_summary(
        *_t(spark, folder, "base", "decision", "change_record")
    )


def declined_with_limit_change(spark: SparkSession, folder: str) -> DataFrame:
    return limits.declined_with_limit_change(*_t(spark, folder, "decision", "change_record"))


def conflicting_change_records(spark: SparkSession, folder: str) -> DataFrame:
    return limits.conflicting_change_records(read_table(spark, folder, "change_record"))


# -- letters ----------------------------------------------------------------------------------

def letters_before_decision_month(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letters_before_decision_month(*_t(spark, folder, "decision", "letter"))


def letter_sent_or_missing(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letter_sent_or_missing(*_t(spark, folder, "base", "decision", "letter"))


def letter_sent_or_missing_all(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letter_sent_or_missing_all(*_t(spark, folder, "base", "decision", "letter"))


def wrong_language_letters(spark: SparkSession, folder: str) -> DataFrame:
    return letters.wrong_language_letters(*_t(spark, folder, "base", "decision", "letter"))


def letter_exceptions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letter_exceptions_by_day(*_t(spark, folder, "base", "decision", "letter"))


def letter_exceptions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letter_exceptions_by_month(*_t(spark, folder, "base", "decision", "letter"))


def monthly_letter_volume_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return letters.monthly_letter_volume_by_code(read_table(spark, folder, "letter"))


def repeated_letters(spark: SparkSession, folder: str) -> DataFrame:
    return letters.repeated_letters(read_table(spark, folder, "letter"))


def letter_turnaround_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letter_turnaround_by_week(*_t(spark, folder, "decision", "letter"))


def letter_code_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letter_code_status_mismatch(*_t(spark, folder, "decision", "letter"))


def letters_for_undecided_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return letters.letters_for_undecided_accounts(*_t(spark, folder, "letter", "decision", "base"))


def wrong_language_share_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return letters.wrong_language_share_by_province(*_t(spark, folder, "base", "letter"))


# -- monitor ----------------------------------------------------------------------------------

_MONITOR_INPUTS = ("base", "decision", "letter", "change_record")


def campaign_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monitor and keep it as a table, replacing the previous run's."""
    df = monitor.campaign_monitor(*_t(spark, folder, *_MONITOR_INPUTS))
    return write_table(df, output_root(spark, "campaign_monitor"))


def campaign_monitor_composed(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.campaign_monitor_composed(*_t(spark, folder, *_MONITOR_INPUTS))


def accounts_needing_attention(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.accounts_needing_attention(*_t(spark, folder, *_MONITOR_INPUTS))


def monitor_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.monitor_flag_counts(*_t(spark, folder, *_MONITOR_INPUTS))


def monitor_formulation_diff(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.monitor_formulation_diff(*_t(spark, folder, *_MONITOR_INPUTS))


# -- funnel -----------------------------------------------------------------------------------

_ALL = ("base", "call_record", "decision", "change_record", "letter")


def campaign_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.campaign_kpi_summary(*_t(spark, folder, *_ALL))


def campaign_funnel_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.campaign_funnel_by_segment(*_t(spark, folder, *_ALL))


def response_rate_by_offer_amount(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.response_rate_by_offer_amount(*_t(spark, folder, "base", "call_record"))


def campaign_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.campaign_backlog_by_day(*_t(spark, folder, *_ALL))


def response_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.response_by_campaign(*_t(spark, folder, "campaign_contact", "call_record"))


def uplift_by_offer_step(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.uplift_by_offer_step(*_t(spark, folder, "base", "offer_assignment", "call_record"))


def responders_without_decision(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.responders_without_decision(*_t(spark, folder, "base", "call_record", "decision"))


def decisions_without_call(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.decisions_without_call(*_t(spark, folder, "decision", "call_record"))


def call_to_decision_lag(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.call_to_decision_lag(*_t(spark, folder, "call_record", "decision"))


def decision_to_letter_lag(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.decision_to_letter_lag(*_t(spark, folder, "decision", "letter"))


# -- batches that follow from the audit -------------------------------------------------------

def _follow_up(spark: SparkSession, batch: DataFrame, name: str) -> DataFrame:
    """Keep what is due and what was set aside as two tables, and return what is due."""
    with scratch_table(batch, name) as stored:
        write_table(follow_up.set_aside(stored), output_root(spark, name, "set_aside"))
        return write_table(follow_up.due(stored), output_root(spark, name, "due"))


def letter_reissue_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Letters still to send; accounts with contradictory decisions are kept in a table of their own."""
    batch = follow_up.letter_reissues(*_t(spark, folder, "base", "decision", "letter"))
    return _follow_up(spark, batch, "letter_reissue")


def limit_correction_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Limit corrections to post; unclear accounts are kept in a table of their own, with the reason."""
    batch = follow_up.limit_corrections(*_t(spark, folder, "base", "decision", "change_record"))
    return _follow_up(spark, batch, "limit_correction")


# -- feed quality -----------------------------------------------------------------------------

def table_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_quality_report(dict(zip(_ALL, _t(spark, folder, *_ALL))))


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    base, *feeds = _t(spark, folder, *_ALL)
    return quality.orphan_records(base, dict(zip(_ALL[1:], feeds)))


def nonstandard_code_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nonstandard_code_values(*_t(spark, folder, "decision", "letter"))


def clean_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean decision status text and keep the result as a curated table."""
    df = quality.clean_decisions(read_table(spark, folder, "decision"))
    return write_table(df, output_root(spark, "curated_clean", "decision"))


def clean_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Clean letter code and language text and keep the result as a curated table."""
    df = quality.clean_letters(read_table(spark, folder, "letter"))
    return write_table(df, output_root(spark, "curated_clean", "letter"))


# -- sketches ---------------------------------------------------------------------------------

def approx_daily_responders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_responders(read_table(spark, folder, "call_record"))


def approx_total_responders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_total_responders(read_table(spark, folder, "call_record"))


def approx_top_callers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_callers(read_table(spark, folder, "call_record"))


def approx_mismatch_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_mismatch_quantiles(*_t(spark, folder, "base", "decision", "change_record"))


# -- models -----------------------------------------------------------------------------------

def _modelled(spark: SparkSession, folder: str, name: str, labelled: DataFrame,
              result: Callable[[PipelineModel, DataFrame], DataFrame]) -> DataFrame:
    """Fit a model to labelled accounts; keep the model, and its result for the same accounts."""
    scope = _scope(spark, folder)
    with scratch_table(labelled, name) as rows:
        model = propensity.fit(rows)
        model.write().overwrite().save(output_root(spark, "models", scope, name))
        return write_table(result(model, rows.drop(propensity.LABEL)), output_root(spark, "scores", scope, name))


def response_propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit who-responds on base attributes, keep the model, and keep every account's score."""
    labelled = propensity.response_training_set(*_t(spark, folder, "base", "call_record"))
    return _modelled(spark, folder, "response_propensity", labelled, propensity.score)


def approval_propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit approve-or-decline on base attributes of decided accounts; keep model and scores."""
    labelled = propensity.approval_training_set(*_t(spark, folder, "base", "decision"))
    return _modelled(spark, folder, "approval_propensity", labelled, propensity.score)


def offer_response_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's modelled gain in response chance from a larger offer."""
    labelled = propensity.response_training_set(*_t(spark, folder, "base", "call_record"))
    return _modelled(spark, folder, "offer_response_uplift", labelled, propensity.offer_uplift)


def segment_province_response_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.smoothed_response_rates(*_t(spark, folder, "base", "call_record"))


def approval_rate_by_segment_province(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.smoothed_approval_rates(*_t(spark, folder, "base", "decision"))


# -- how the process runs ---------------------------------------------------------------------

def orphan_account_matches(spark: SparkSession, folder: str) -> DataFrame:
    return orphans.orphan_account_matches(*_t(spark, folder, "base", "call_record", "decision", "change_record", "letter"))


def decision_waiting_curve(spark: SparkSession, folder: str) -> DataFrame:
    return waiting.decision_waiting_curve(*_t(spark, folder, "base", "call_record", "decision"))


def approval_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.approval_rate_shifts(*_t(spark, folder, "base", "decision"))


def offer_assignment_balance(spark: SparkSession, folder: str) -> DataFrame:
    return offer_test.offer_assignment_balance(*_t(spark, folder, "base", "offer_assignment"))


def usual_account_paths(spark: SparkSession, folder: str) -> DataFrame:
    return paths.usual_account_paths(*_t(spark, folder, "call_record", "decision", "change_record", "letter"))


def campaign_overlap_periods(spark: SparkSession, folder: str) -> DataFrame:
    return contacts.campaign_overlap_periods(read_table(spark, folder, "campaign_contact"))


def declined_caller_words(spark: SparkSession, folder: str) -> DataFrame:
    return notes.declined_caller_words(*_t(spark, folder, "call_record", "decision"))


# -- runs that keep tables --------------------------------------------------------------------

def load_campaign_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the five feeds under the output folder and return the load report."""
    return curated.load_campaign_tables(spark, folder, output_root(spark, "curated"))


def campaign_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run today's audit, keep its seven results, and return the run manifest."""
    return audit_run.campaign_audit_run(spark, folder, output_root(spark, "audit_runs"))


# -- incremental and streaming ----------------------------------------------------------------

def _scope(spark: SparkSession, folder: str) -> str:
    """A stable short name for a source folder and output location, so that stream progress
    and the tables it describes always belong together and state of different sources never
    mixes."""
    ident = f"{folder.rstrip('/')}|{output_root(spark)}"
    return hashlib.sha1(ident.encode()).hexdigest()[:12]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def _feed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a feed stored either as a folder of files or as one file in `folder`."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return feeds.stream_feed(spark, path, name)
    return feeds.stream_feed(spark, folder, name, file_filter=f"{name}.parquet")


def _stream_paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where a stream keeps its table, and its progress beside it: neither is of use alone."""
    root = output_root(spark, "streams", _scope(spark, folder), name)
    return f"{root}/table", f"{root}/progress"


def monitor_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed files that arrived since the last run into the monitor store, as one batch."""
    root = output_root(spark, "monitor_store", _scope(spark, folder))
    files = {name: incremental.feed_files(spark, folder, name) for name in incremental.FEEDS}
    store = incremental.store_for(spark, root, files)
    store.apply_files(files)
    return store.table()


def stream_daily_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, folder, "daily_call_volume")
    stream_calls.daily_call_volume_stream(_feed_stream(spark, folder, "call_record"), table, ckpt)
    return spark.read.parquet(table)


def stream_daily_responders(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, folder, "daily_responders")
    stream_calls.daily_responders_stream(_feed_stream(spark, folder, "call_record"), table, ckpt)
    return spark.read.parquet(table)


def stream_hourly_calls_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, folder, "hourly_calls")
    stream_calls.hourly_calls_watermarked(_feed_stream(spark, folder, "call_record"), table, ckpt)
    try:
        return spark.read.parquet(table).select(*stream_calls.HOURLY_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], stream_calls.HOURLY_SCHEMA)


def stream_approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, folder, "approval_rates")
    stream_decisions.approval_rates_stream(_feed_stream(spark, folder, "decision"), table, ckpt)
    return spark.read.parquet(table)


def _upsert(spark: SparkSession, folder: str, name: str, kind: type[incremental.MonitorStore],
            streamed: tuple[str, ...], tables: tuple[str, ...] = ("base",)) -> DataFrame:
    """Bring a store up to date with the feeds that are read as `tables`, then with the `streamed` ones."""
    root = output_root(spark, "streams", _scope(spark, folder), name)
    files = {feed: incremental.feed_files(spark, folder, feed) for feed in tables}
    store = incremental.store_for(spark, root, files, kind)
    store.apply_files(files)
    streams = {feed: _feed_stream(spark, folder, feed) for feed in streamed}
    stream_monitor.monitor_upsert_stream(streams, store, f"{store.root}/progress")
    return store.table()


def stream_monitor_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor kept from the base table and the three other feeds as streams."""
    return _upsert(spark, folder, "monitor_store", incremental.MonitorStore, ("decision", "letter", "change_record"))


def stream_letter_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and mistimed letters kept from the base table and the decision and letter streams."""
    return _upsert(spark, folder, "letter_exceptions", incremental.LetterExceptionStore, ("decision", "letter"))


def stream_wrong_language_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on streamed letters in the wrong language, also those whose decision comes later."""
    return _upsert(spark, folder, "wrong_letters", incremental.WrongLetterStore, ("letter",), ("base", "decision"))


def stream_overdue_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions that got no letter within a week, kept from the decision and letter streams."""
    return _upsert(spark, folder, "overdue_letters", incremental.OverdueLetterStore, ("decision", "letter"), ())
