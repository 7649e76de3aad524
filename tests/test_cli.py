import json
from datetime import date

import pytest

from visitledger.cli import JOBS, build_parser
from visitledger.functions.codes import CodeRange
from visitledger.period import Period

EXPORT_COMMAND = "visit_export in --output-dir out"


def parse_command(command):
    return build_parser().parse_args(command.split())


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    options = parse_command(
        f"{EXPORT_COMMAND} --period 2025-07-01..2025-07-15 --facilities 001,002"
    )
    assert options.period == Period(date(2025, 7, 1), date(2025, 7, 15))
    assert options.facilities == ["001", "002"]
    assert parse_command("frequent_drug_sets in --min-share 0.01").min_share == 0.01
    conditions = parse_command(
        "condition_visit_flags in --conditions asthma=j45-j46"
    ).conditions
    assert conditions == {"asthma": CodeRange("J45", "J46")}


@pytest.mark.parametrize("line", [EXPORT_COMMAND, f"{EXPORT_COMMAND} --period 2025-13"])
def test_rejects_missing_or_invalid_period(line):
    with pytest.raises(SystemExit):
        parse_command(line)
