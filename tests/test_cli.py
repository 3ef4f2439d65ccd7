"""The command line runs jobs against a data folder."""

from daybook.__main__ import main
from daybook.session import new_work_dir


def test_job_command_writes_rows(spark, data_dir):
    out = new_work_dir(spark, "cli") + "/top_users"
    assert main(["job", "top-users", "--root", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
