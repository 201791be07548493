"""Jobs over client log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import logs as lg
from fleetlens.sources.sinks import write_text_per_file
from fleetlens.sources.tables import Tables


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).client_logs


def parse_trace_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.parse_trace_logs(_logs(spark, tables_dir))


def parse_legacy_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.parse_legacy_logs(_logs(spark, tables_dir))


def write_trace_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.render_trace_lines(lg.parse_legacy_logs(_logs(spark, tables_dir)))


def convert_legacy_logs(spark: SparkSession, tables_dir: str, out_path: str, debug: bool = False) -> None:
    """Rewrite legacy logs in trace format, one text file per source file."""
    lines = lg.render_trace_lines(lg.parse_legacy_logs(_logs(spark, tables_dir)), debug)
    write_text_per_file(lines, out_path, ["resource_id", "file_name"], ["record"])


def redact_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.redact_log_messages(_logs(spark, tables_dir))


def log_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.log_error_summary(_logs(spark, tables_dir))
