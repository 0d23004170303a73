from datetime import date
from decimal import Decimal

import pytest

from staffloom.catalog import all_jobs
from staffloom.cli import main, parse_option
from staffloom.plans.payroll import department_payroll
from staffloom.sources.warehouse import read_table
from tests.support import collect_multiset


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("x=3", 3),
        ("x=2.5", Decimal("2.5")),
        ("x=false", False),
        ("x=Field Service", "Field Service"),
        ("x=2025-06-30", date(2025, 6, 30)),
        ('x=["2025-06-30", "Talent", 7]', [date(2025, 6, 30), "Talent", 7]),
    ],
)
def test_parse_option_infers_value_type(text, value):
    assert parse_option(text) == ("x", value)


def test_every_job_is_listed_and_can_be_described(capsys):
    main(["list"])
    main(["describe", "salary_list_page"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in all_jobs())
    assert "size = 5" in stdout


def test_run_defaults_to_payroll_report(spark, small_dir, tmp_path):
    main(["run", "--input", small_dir, "--save", str(tmp_path / "result")])
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_multiset(department_payroll(spark, small_dir))


def test_list_option_accepts_single_value(spark, small_dir, capsys):
    main(
        ["run", "headcount_pivot", "--input", small_dir, "--set", "names=Brand Studio"]
    )
    assert "\n|brand_studio|\n" in capsys.readouterr().out


def test_job_publishes_to_output_dir(spark, small_dir, output_dir, capsys):
    main(
        [
            "run",
            "generate_test_orders",
            "--input",
            small_dir,
            "--output",
            output_dir,
            "--set",
            "count=3",
        ]
    )
    main(["tables", output_dir])
    stdout = capsys.readouterr().out
    assert stdout.count("|2024-") == 3
    assert "test_orders: order_id, customer_id" in stdout


def test_tidy_compacts_appended_table_in_place(
    spark, small_dir, awkward_dir, output_dir, capsys
):
    for input_dir in (small_dir, awkward_dir):
        main(
            [
                "run",
                "shared_sequence_keys",
                "--input",
                input_dir,
                "--output",
                output_dir,
            ]
        )
    before_df = read_table(spark, output_dir, "sequence_keys")
    main(
        ["tidy", output_dir, "sequence_keys", "sequence_key", "--action", "REORGANIZE"]
    )
    after_df = read_table(spark, output_dir, "sequence_keys")
    assert (len(before_df.inputFiles()), len(after_df.inputFiles())) == (2, 1)
    assert collect_multiset(after_df) == collect_multiset(before_df)
    main(["tables", output_dir])
    assert f'"last_key": {after_df.count()}' in capsys.readouterr().out


@pytest.mark.parametrize(
    "mistake",
    [["no_such_job"], ["org_chart", "--set", "x=3"], ["org_chart", "--output", "x"]],
)
def test_rejects_invalid_arguments_before_spark_starts(mistake):
    with pytest.raises(SystemExit):
        main(["run", *mistake, "--input", "nowhere"])
