"""Pipeline run metrics derived from job logs and stored validation reports."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    try_variant_get,
    when,
)

from tillhouse.functions.dates import parse_strict_date
from tillhouse.functions.json_text import (
    get_json_array,
    get_json_field,
    parse_json_object,
)
from tillhouse.operators.cleaning import STAGES

# The layer and stage of each event that a complete attempt logs, in order.
_STEPS = (
    *(("silver", stage) for stage in (*STAGES, "write_done")),
    ("quality", "write_report"),
)


def summarize_attempts(job_logs: DataFrame) -> DataFrame:
    """Summarize each attempt's row counts per stage, its progress and the next stage to run.

    If a stage was logged more than once, its last log line is used, even if it lacks the field.
    """
    attempts = (
        _parse_events(job_logs)
        .groupBy("attempt_id")
        .agg(
            F.min("dataset").alias("dataset"),
            max_by("ingest_date", _stage_line_number("silver", "read_bronze")).alias(
                "ingest_date"
            ),
            *(
                max_by("rows", _stage_line_number("silver", stage)).alias(stage)
                for stage in STAGES
            ),
            (count(_stage_line_number("silver", "write_done")) > 0).alias("written"),
            max_by("success", _stage_line_number("quality", "write_report")).alias(
                "passed"
            ),
        )
    )
    next_stage = (
        when(~col("written"), "silver")
        .when(isnull("passed"), "validation")
        .when(col("passed"), "gold")
        .otherwise("blocked")
    )
    return attempts.withColumn("next_stage", next_stage)


def compute_stage_durations(job_logs: DataFrame) -> DataFrame:
    """Compute durations and counts of started and unfinished attempts per dataset and stage.

    A stage's duration is measured from the previous stage's last event to its own last event.
    """
    start_time = col("began")
    end_time = col("ended")
    end_times = {
        stage: max_by("logged_at", _stage_line_number(layer, stage))
        for layer, stage in _STEPS
    }
    spans = [
        struct(
            lit(stage).alias("stage"),
            end_times[previous_stage].alias("began"),
            end_times[stage].alias("ended"),
        )
        for previous_stage, stage in pairwise(end_times)
    ]
    duration_seconds = (end_time - start_time).cast("decimal(20,6)").cast("double")
    return (
        _parse_events(job_logs)
        .groupBy("attempt_id")
        .agg(F.min("dataset").alias("dataset"), array(*spans).alias("spans"))
        .select("dataset", inline("spans"))
        .filter(start_time.isNotNull())
        .groupBy("dataset", "stage")
        .agg(
            count("*").alias("attempts"),
            count_if(end_time.isNull()).alias("stopped"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("longest_seconds"),
        )
    )


def check_history(quality_reports: DataFrame) -> DataFrame:
    """Count runs and failures per dataset and check, and flag checks that are still failing."""
    report, result = col("report"), col("result")
    check_results = (
        quality_reports.select(parse_json_object(col("report_text")).alias("report"))
        .select(
            get_json_field(report, "$.dataset", "string").alias("dataset"),
            parse_strict_date(get_json_field(report, "$.ingest_date", "string")).alias(
                "ingest_date"
            ),
            explode(get_json_array(report, "$.results")).alias("result"),
        )
        .select(
            "dataset",
            "ingest_date",
            get_json_field(result, "$.expectation_type", "string").alias(
                "expectation_type"
            ),
            get_json_field(result, "$.kwargs.column", "string").alias("col_name"),
            (~get_json_field(result, "$.success", "boolean")).alias("failed"),
        )
        .dropna()
    )
    history = check_results.groupBy("dataset", "expectation_type", "col_name").agg(
        count("*").alias("checks"),
        count_if("failed").alias("failures"),
        F.max("ingest_date").alias("last_checked"),
        F.max(when(col("failed"), col("ingest_date"))).alias("last_failure"),
    )
    return history.withColumn("failing_now", equal_null("last_failure", "last_checked"))


def _parse_events(job_logs: DataFrame) -> DataFrame:
    """Parse the JSON event fields from each log line. Fields are null for non-event lines."""
    event = col("event")
    return job_logs.withColumn("event", parse_json_object(col("log_text"))).select(
        "attempt_id",
        "line_no",
        "dataset",
        "logged_at",
        try_variant_get(event, "$.layer", "string").alias("layer"),
        try_variant_get(event, "$.stage", "string").alias("stage"),
        get_json_field(event, "$.rows", "bigint").alias("rows"),
        get_json_field(event, "$.success", "boolean").alias("success"),
        parse_strict_date(get_json_field(event, "$.ingest_date", "string")).alias(
            "ingest_date"
        ),
    )


def _stage_line_number(layer: str, stage: str) -> Column:
    return when((col("layer") == layer) & (col("stage") == stage), col("line_no"))
