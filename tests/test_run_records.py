"""Tests for job logs, reports and schema checks, with synthetic data and hand-computed results."""

from datetime import datetime

from tests.building import DAY_1, DAY_2, create_df, line, make_text_line, write_table
from tillhouse.plans.queries import validate_silver_schema
from tillhouse.quality import operations


def create_logs_df(spark, *attempts: list[str]):
    """Create job logs where line ``n`` of attempt ``a`` is logged ``a * n`` seconds after start."""
    rows = [
        {
            "attempt_id": attempt_id,
            "line_no": line_no,
            "dataset": "shop",
            "logged_at": datetime(2025, 3, 1, second=attempt_id * line_no),
            "log_text": log_text,
        }
        for attempt_id, log_lines in enumerate(attempts, start=1)
        for line_no, log_text in enumerate(log_lines)
    ]
    return create_df(spark, "job_logs", rows)


def event(stage: str, extra_fields: str = "", layer: str = "silver") -> str:
    return f'{{"layer": "{layer}", "stage": "{stage}"{extra_fields}}}'


def test_log_parsing_accepts_duplicate_keys_but_not_truncated_or_mistyped_values(spark):
    write_done = event("write_done", ', "path": "a", "path" : "{b"')
    logs_df = create_logs_df(
        spark,
        [
            event(
                "read_bronze",
                ', "rows": 1, "x": {"rows": 2, "y": 1, "y": 1}, "rows": 3',
            ),
            write_done,
        ],
        [
            event("read_bronze", ', "rows": 4'),
            event("read_bronze", ', "rows": "5"'),
            write_done[:-1],
        ],
        [write_done, event("write_report", ', "success": false', "quality"), None],
    )
    summary_df = operations.summarize_attempts(logs_df).orderBy("attempt_id")
    assert summary_df.select(
        "read_bronze", "written", "passed", "next_stage"
    ).collect() == [
        (3, True, None, "validation"),
        (None, False, None, "silver"),
        (None, True, False, "blocked"),
    ]


def test_stage_duration_is_measured_from_previous_event(spark):
    log_lines = [event("read_bronze"), event("after_standardize")]
    assert sorted(
        operations.compute_stage_durations(
            create_logs_df(spark, log_lines, log_lines, log_lines[:1])
        ).collect()
    ) == [
        ("shop", "after_drop_nulls", 2, 2, None, None),
        ("shop", "after_standardize", 3, 1, 1.5, 2.0),
    ]


def test_check_history_includes_report_with_duplicate_json_key(spark):
    result_json = '{"expectation_type": "t", "kwargs": {"column": "c"}, "success": 1, "success": false}'
    report_json = (
        f'{{"dataset": "shop", "ingest_date": "{DAY_1}", "results": [{result_json}]}}'
    )
    history_df = operations.check_history(
        create_df(spark, "quality_reports", [{"report_text": report_json}])
    )
    assert history_df.collect() == [("shop", "t", "c", 1, 1, DAY_1, DAY_1, True)]


def test_schema_checks_use_stored_schema_of_each_run_date(spark, tmp_path):
    typed_rows = [
        line(invoice_no=str(n), customer_id=None if n < 3 else n) for n in range(20)
    ]
    text_rows = [
        make_text_line(ingest_date=DAY_2, customer_id=value)
        for value in ("7", " ", None)
    ]
    write_table(tmp_path, "bronze_typed", typed_rows)
    write_table(tmp_path, "bronze_lines", text_rows)
    actual = sorted(validate_silver_schema(spark, str(tmp_path)).collect())
    common_results = [
        ("string", 0, True),
        (None, None, False),
        ("string", 0, True),
        ("int", 0, True),
    ]
    assert [row[4:] for row in actual] == [
        *common_results,
        *[("bigint", 3, True)] * 2,
        *common_results,
        *[("string", 1, False)] * 2,
    ]
