"""Argument handling of the job command line."""

import pytest

from salesmart.cli import parser


def test_commands_parse_their_arguments():
    args = parser().parse_args(["backfill", "--landing", "L", "--warehouse", "W", "--from", "2023-04-01", "--to", "2023-04-30"])
    assert (args.command, args.landing, args.warehouse, args.start, args.end) == ("backfill", "L", "W", "2023-04-01", "2023-04-30")
    args = parser().parse_args(["load-day", "--landing", "L", "--warehouse", "W", "--quarantine"])
    assert args.date is None and args.quarantine


def test_backfill_needs_its_range():
    with pytest.raises(SystemExit):
        parser().parse_args(["backfill", "--landing", "L", "--warehouse", "W"])
