"""The command line runs batch jobs and streaming jobs end to end."""

from __future__ import annotations

import os
import tempfile

from citystream.cli import main
from citystream.schemas import AIR_QUALITY


def test_batch_job_writes_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="citystream-cli-"), "wards.parquet")
    main(["batch", "ward_energy_summary", "--data", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
