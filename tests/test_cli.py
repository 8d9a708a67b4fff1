"""The command line runs a job with typed arguments and writes its result."""

import tempfile

from ebbflow.__main__ import main


def test_cli_runs_a_job_and_writes_the_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    code = main(["features_as_of", f"{data_root}/sf0.001", "--arg", "as_of:int=1609804800000000",
                 "--show", "0", "--out", out])
    assert code == 0
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert "churned" in written.columns
