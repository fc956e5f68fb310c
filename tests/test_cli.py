"""The command-line entry lists jobs and writes a job's result."""

import pyarrow.parquet as pq

from dimtrail.__main__ import jobs, main
from dimtrail.plans import loads


def test_list_and_run(spark, sf001, work_dir, capsys):
    assert "next_type2_table" in jobs() and "type2_after_all_loads" in jobs()
    assert main(["list"]) == 0
    assert "next_type2_table" in capsys.readouterr().out
    out = f"{work_dir}/next"
    assert main(["run", "next_type2_table", "--folder", sf001, "--out", out]) == 0
    assert pq.read_table(out).num_rows == loads.next_type2_table(spark, sf001).count()
    assert main(["run", "no_such_job", "--folder", sf001, "--out", f"{work_dir}/x"]) == 2
