"""The command-line runner finds every job and writes a result."""

from rateloom import cli
from tests.oracle import data_dir


def test_runs_a_job_to_parquet(spark, scratch):
    out = f"{scratch}/shape"
    cli.main(["table_shape", data_dir("sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row["columns"] == 6 and row["rows"] > 0
