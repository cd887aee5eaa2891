import re

import pytest

from bookhouse.cli import main
from bookhouse.jobs import STREAMS
from bookhouse.quality.queries import check_negative_price
from tests.support import (
    assert_same_rows,
    at,
    booking,
    write_json_delivery,
    make_raw_df,
    raw_row,
    typed_row,
)


@pytest.fixture
def target(warehouse) -> list[str]:
    return ["--warehouse", warehouse.location.uri, "--prefix", warehouse.prefix]


def test_cli_runs_each_step_and_exits_nonzero_on_failed_quality_check(
    drop, warehouse, target, capsys
):
    source_args = ["--folder", str(drop)]
    write_json_delivery(drop / "a.json", booking(1, "attraction"))
    assert main(["setup", *target]) == 0
    assert main(["check", *target]) == 1
    assert main(["load", *source_args, *target]) == 0
    assert main(["build", *target]) == 0
    assert main(["check", *target]) == 0

    write_json_delivery(drop / "b.json", booking("n/a"))
    assert main(["run", *source_args, *target]) == 1
    assert warehouse.mart.read().count() == 1
    assert main(["summary", *source_args]) == 0
    assert "|attraction|1" in capsys.readouterr().out


def test_cli_lists_and_runs_named_jobs(spark, odd_snapshot, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert check_negative_price.__doc__ in capsys.readouterr().out

    job_args = ["job", "--name", "check_negative_price"]
    output_path = str(tmp_path / "result")
    assert main([*job_args, "--snapshot", odd_snapshot, "--output", output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path), check_negative_price(spark, odd_snapshot)
    )


def test_rollback_or_quarantine_unblocks_mart_publish(spark, warehouse, target):
    invalid_row = raw_row(1, type="cruise", loaded_at=at(7))
    warehouse.bookings.append(
        make_raw_df(spark, raw_row(1), invalid_row, raw_row(2, loaded_at=at(7)))
    )
    assert main(["build", "--layer", "staging", *target]) == 0
    assert main(["publish", *target]) == 1

    assert (
        main(["rollback", "--start", "2025-04-07", "--end", "2025-04-08", *target]) == 0
    )
    assert main(["publish", *target]) == 0
    assert_same_rows(warehouse.mart.read(), [typed_row(1)])

    assert main(["publish", "--quarantine", *target]) == 0
    assert_same_rows(
        warehouse.mart.read(), [typed_row(1), typed_row(2, loaded_at=at(7))]
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_each_stream_writes_to_its_documented_table(spark, warehouse, target, stream):
    warehouse.bookings.append(make_raw_df(spark, *[raw_row(1, location=None)] * 10))
    assert main(["follow", "--stream", stream, *target]) == 0
    (table,) = re.findall(r"\w+\.\w+", STREAMS[stream].__doc__)
    assert spark.table(warehouse.prefix + table).count() == 1
