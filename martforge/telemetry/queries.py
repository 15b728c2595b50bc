"""Entry points that run the telemetry analyses on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.sources import event_log, history, monitor
from martforge.sources.scratch import new_folder
from martforge.sources.store import publish
from martforge.sources.tables import read_for_parsing, read_table, read_tables
from martforge.telemetry import (
    applications,
    attribution,
    comparisons,
    gaps,
    reports,
    spans,
    tasks,
    timings,
)
from martforge.telemetry.log_records import job_records, read_events, stage_records


def stage_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monitor's saved stage listings into one typed table."""
    return monitor.decode_stages(read_for_parsing(spark, data_dir, "monitor_dumps"))


def job_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monitor's saved job listings into one typed table."""
    return monitor.decode_jobs(read_for_parsing(spark, data_dir, "monitor_dumps"))


def app_stats_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's totals from its saved listings, stopping at the first unreadable one."""
    return applications.summarize_dumps(
        read_for_parsing(spark, data_dir, "monitor_dumps")
    )


def stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage counts and shuffle volume per application."""
    return applications.stage_totals(read_table(spark, data_dir, "stage_records"))


def job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job counts per application."""
    return applications.job_totals(read_table(spark, data_dir, "job_records"))


def completed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's completed stages with their task counts and shuffle volume."""
    return applications.completed_stages(read_table(spark, data_dir, "stage_records"))


def succeeded_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's successful jobs with their stage ids."""
    return applications.succeeded_jobs(read_table(spark, data_dir, "job_records"))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one duration per run and step, along with the run's wall-clock time."""
    return spans.compute_step_durations(read_table(spark, data_dir, "step_spans"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock time of each run that has spans."""
    return spans.compute_run_durations(read_table(spark, data_dir, "step_spans"))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each registered run to a new shared history table and return the stored reports."""
    telemetry = read_tables(
        spark, data_dir, "mart_runs", "step_spans", "stage_records", "job_records"
    )
    stored_reports = history.append_reports(
        reports.build_reports(*telemetry), new_folder(spark, "history")
    )
    return reports.with_step_lists(stored_reports, "run_id")


def scan_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all standalone report files into one table."""
    parsed_reports = history.decode_reports(
        read_for_parsing(spark, data_dir, "report_files")
    )
    return reports.with_step_lists(parsed_reports, *history.FILE_RUN_KEY)


def append_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``run_history`` and then the standalone report files to a new shared history table, and return it."""
    history_dir = new_folder(spark, "history")
    history.append_reports(read_table(spark, data_dir, "run_history"), history_dir)
    history.append_reports(
        history.decode_reports(read_for_parsing(spark, data_dir, "report_files")),
        history_dir,
    )
    return reports.with_step_totals(history.read_history(spark, history_dir), "run_id")


def step_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all step names in ``run_history``, in heatmap column order."""
    return timings.get_step_names(read_table(spark, data_dir, "run_history")).orderBy(
        "step_no"
    )


def timing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ``run_history`` to one duration column, in seconds, per standard step."""
    return timings.build_timing_matrix(
        read_table(spark, data_dir, "run_history"), spans.STANDARD_STEPS
    )


def slow_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap cells from ``run_history`` and flag the slow steps."""
    return timings.build_heatmap_cells(read_table(spark, data_dir, "run_history")).drop(
        "experiment"
    )


def timing_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap cells from all standalone report files and flag the slow steps."""
    parsed_reports = history.decode_reports(
        read_for_parsing(spark, data_dir, "report_files")
    )
    return timings.build_heatmap_cells(parsed_reports, history.FILE_RUN_KEY)


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration, memory usage and speedups per configuration."""
    return comparisons.compare_settings(
        *read_tables(spark, data_dir, "mart_runs", "step_spans")
    )


def experiment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean input size, shuffle volume, task count and job count per configuration."""
    return comparisons.load_by_setting(
        *read_tables(spark, data_dir, "mart_runs", "stage_records", "job_records")
    )


def cache_time_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time saved or lost per step in optimized mode."""
    return comparisons.compare_cache_costs(
        *read_tables(spark, data_dir, "mart_runs", "step_spans")
    )


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag finished runs that are slow relative to recent runs of the same configuration."""
    return comparisons.flag_slow_runs(
        *read_tables(spark, data_dir, "mart_runs", "step_spans")
    )


def job_shuffle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task counts and shuffle volume per job, counting each shared stage once."""
    return attribution.cost_by_job(
        *read_tables(spark, data_dir, "job_records", "stage_records")
    )


def step_shuffle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage counts, task counts and data volume per run and mart step."""
    return attribution.cost_by_step(
        *read_tables(spark, data_dir, "mart_runs", "step_spans", "stage_records")
    )


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs and applications with missing or inconsistent telemetry."""
    return gaps.find_telemetry_gaps(
        *read_tables(
            spark, data_dir, "mart_runs", "step_spans", "stage_records", "job_records"
        )
    )


def event_log_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stage records extracted from the archived event logs."""
    return publish(
        stage_records(_load_log_events(spark, data_dir)),
        new_folder(spark, "records"),
        "stage_records",
    )


def event_log_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the job records extracted from the archived event logs."""
    return publish(
        job_records(_load_log_events(spark, data_dir)),
        new_folder(spark, "records"),
        "job_records",
    )


def executor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tasks, input and shuffle volume across executors for each logged run."""
    return tasks.compute_executor_load(read_for_parsing(spark, data_dir, "event_logs"))


def cache_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and final cache size, in memory and on disk, for each logged run."""
    return tasks.compute_cache_footprint(
        read_for_parsing(spark, data_dir, "event_logs")
    )


def run_parallelism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each logged run spent with zero, one or multiple tasks running."""
    return tasks.compute_run_parallelism(
        read_for_parsing(spark, data_dir, "event_logs")
    )


def stage_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged stage's straggler tasks and report whether the slowest processed more data."""
    return tasks.find_stage_stragglers(read_for_parsing(spark, data_dir, "event_logs"))


def _load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    log_dir = new_folder(spark, "event-logs")
    event_log.restore_logs(read_table(spark, data_dir, "event_logs"), log_dir)
    return read_events(spark, log_dir)
