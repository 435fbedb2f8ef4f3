import pytest

from riskwatch import cli
from riskwatch.catalog import JOBS
from tests.builders import make_loan

LOCATION_ARGS = ["--source", "in", "--output", "out"]


def test_every_job_has_subcommand_with_source_and_output_options():
    parser = cli.build_parser()
    for name in JOBS:
        assert parser.parse_args([name, *LOCATION_ARGS]).output == "out"


def test_missing_input_prints_error_and_exits_nonzero(spark, source, output, capsys):
    assert (
        cli.main(["monitor_predictions", "--source", source(), "--output", str(output)])
        == 1
    )
    assert "'prediction_log' not found" in capsys.readouterr().err


@pytest.mark.parametrize("gate", ["release_readiness_checks"])
def test_failed_readiness_check_exits_with_failed_check_status(
    spark, source, output, gate
):
    tables = source(loans=[make_loan(days_past_due=120)])
    assert (
        cli.main([gate, "--source", tables, "--output", str(output)])
        == cli.FAILED_CHECK_STATUS
    )
