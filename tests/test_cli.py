import pytest

from tarnhouse.cli import main
from tests.records import DAY, event, raw, list_raw_files


@pytest.fixture
def cli(lake, capsys):
    """Provide a CLI runner for the test lakehouse that returns the exit code and stdout."""

    def run(*args) -> tuple[int, str]:
        exit_code = main(
            [*map(str, args), "--root", lake.root.path, "--prefix", lake.prefix]
        )
        return exit_code, capsys.readouterr().out

    return run


def test_exit_codes_reflect_quality_gate_result(cli, tmp_path):
    assert cli("rebuild", "silver")[0] == cli("rebuild", "marts")[0] == 1
    assert cli("probe")[0] == 0
    assert cli("daily", "--run-id", "monday")[0] == 0

    raw(event("a", metric_name=None)).write.parquet(str(tmp_path / "bad"))
    exit_code, output = cli("daily", "--run-id", "tuesday", "--input", tmp_path / "bad")
    assert exit_code == 1 and "not_null on silver_source_events.metric_name" in output
    assert cli("check", "--layer", "marts") == (0, "0 of 24 checks failed\n")
    exit_code, output = cli("check")
    assert exit_code == 1 and output.startswith("3 of 68 checks failed")
    assert "test_silver" in cli("past-runs")[1]
    assert "|station|weather_sample|1 " in cli("diagnose")[1]
    assert "|a          |metric_name|" in cli("report", "not_null_failures")[1]
    assert "metric_name:not_null" in cli("metrics")[1]
    exit_code, output = cli("daily-per-source", "--run-id", "wednesday")
    assert exit_code == 1 and "silver_failed" in output and "success" in output


def test_maintenance_commands(cli, lake, tmp_path):
    row = event("a", raw_payload='{"temperature_celsius": 3}')
    raw(row).write.parquet(str(tmp_path / "batch"))
    for batch_id in "12":
        assert cli("land", tmp_path / "batch", "--batch", batch_id) == (
            0,
            "1 rows landed\n",
        )
    assert cli("compact")[0] == 0 and len(list_raw_files(lake)) == 1
    assert cli("reprocess", DAY)[0] == 0 and lake.raw.read().first().metric_value == 3
    assert cli("merge", tmp_path / "batch", "--batch", 3)[0] == 0
    assert "avg_temperature_celsius" in cli("catalog")[1]


def test_uploaded_files_are_queryable_in_silver(cli, lake, tmp_path):
    (tmp_path / "upload.csv").write_text(
        'header\ns,d,2025-03-09,2025-03-09T12:00:00Z,h,"{""a"":1}",,,,Alto\n'
    )
    (tmp_path / "upload.jsonl").write_text(
        '{"observed_at":0,"metric_name":"m","metric_value":1,"location_name":"Belo"}\n'
    )
    cli("land-csv", tmp_path / "upload.csv", "--batch", "1")
    cli(
        "land-json",
        tmp_path / "upload.jsonl",
        "--batch",
        "1",
        "--source",
        "s",
        "--dataset",
        "d",
    )
    assert "Belo" in cli("sql", "select * from stg_raw_source_events")[1]
    assert "silver_source_events: 2 rows" in cli("rebuild", "silver")[1]
    output = cli(
        "sql",
        f"select location_name from {lake.namespace('silver')}.silver_source_events",
    )[1]
    assert "Alto" in output and "Belo" in output

    cli("land-csv", tmp_path / "upload.csv", "--batch", "1")
    assert cli("expirable")[1].count("/raw/source=s/") == 1
    assert "silver_dataset_freshness" in cli("history")[1]
    assert '{"a":1}' in cli("seed", tmp_path / "upload.csv")[1]


def test_builtin_job_publishes_to_given_lakehouse(cli, lake, odd_dir):
    assert cli("job", "run_history", "--data-dir", odd_dir)[0] == 0
    assert lake.table("silver", "run_history").current().row_count > 0


@pytest.mark.parametrize("name", ["daily_gated_run", "silver_check_suite"])
def test_job_exits_nonzero_when_checks_fail(cli, odd_dir, name):
    assert cli("job", name, "--data-dir", odd_dir)[0] == 1


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "gold_layer_rebuild: Replace the four Gold marts" in capsys.readouterr().out
