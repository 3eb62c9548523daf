"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.config import BUNDLED_SUITES
from tillhouse.operators.checks import evaluate_suites, load_suite, suites_from_table
from tillhouse.quality import completeness, deliveries, operations, rules
from tillhouse.sources.layers import overwrite_run_partitions
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, run_dates

_RESULT_COLUMNS = ("row_count", "violations", "success", "suite_success")


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file's header and line structure; quarantine malformed lines by run date."""
    lines = read_table(spark, data_dir, "csv_lines")
    quarantine_path = new_scratch_path(spark, "malformed-lines")
    overwrite_run_partitions(
        deliveries.malformed_lines(lines), quarantine_path, run_dates(lines)
    )
    return deliveries.audit_files(lines)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per delivery, reporting its defects and most frequent value."""
    return deliveries.column_profile(read_table(spark, data_dir, "bronze_lines"))


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, redelivered, late-arriving and future-dated lines per run date."""
    return deliveries.overlap(read_table(spark, data_dir, "silver_lines"))


def run_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in country, product, customer and quantity distributions between run dates."""
    return deliveries.drift(read_table(spark, data_dir, "silver_lines"))


def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for each redelivery changing a line's description or country."""
    return deliveries.corrections(read_table(spark, data_dir, "silver_lines"))


def stored_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and amounts per run date for correct, missing and wrong stored totals."""
    return deliveries.stored_totals(read_table(spark, data_dir, "silver_lines"))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of invoice numbers missing from all deliveries."""
    return completeness.numbering_gaps(read_table(spark, data_dir, "bronze_typed"))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each month's sales as of each run date."""
    return completeness.month_build_up(read_table(spark, data_dir, "silver_lines"))


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, per run date."""
    return rules.stage_counts(read_table(spark, data_dir, "bronze_lines"))


def silver_by_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each configured rule set would keep."""
    bronze = read_table(spark, data_dir, "bronze_lines")
    return rules.compare_rule_sets(bronze, read_table(spark, data_dir, "rule_sets"))


def silver_dedup_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated lines with their counts of occurrences and distinct text variants."""
    return rules.duplicate_groups(read_table(spark, data_dir, "bronze_typed"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and amounts dropped by each cleaning rule, per run date."""
    return rules.reconciliation(read_table(spark, data_dir, "bronze_typed"))


def validate_by_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each configured silver suite, per run date."""
    suites_df = read_table(spark, data_dir, "quality_suites")
    suites = suites_from_table(suites_df.filter(col("suite_name").startswith("silver")))
    results = evaluate_suites(
        read_table(spark, data_dir, "silver_lines"), list(suites.values())
    )
    return results.select("ingest_date", "suite_name", "check_no", *_RESULT_COLUMNS)


def validate_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the strict suite, which also flags duplicates and implausible values."""
    suite = load_suite(BUNDLED_SUITES / "silver_strict.json")
    results = evaluate_suites(read_table(spark, data_dir, "silver_lines"), [suite])
    return results.select("ingest_date", "check_no", "col_name", *_RESULT_COLUMNS)


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged attempt's counts, progress and next stage."""
    return operations.summarize_attempts(read_table(spark, data_dir, "job_logs"))


def run_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's duration per dataset and the number of attempts that stopped there."""
    return operations.compute_stage_durations(read_table(spark, data_dir, "job_logs"))


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failure frequency and latest status of checks in the stored reports."""
    return operations.check_history(read_table(spark, data_dir, "quality_reports"))
