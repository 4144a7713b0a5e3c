"""Jobs that store tables, on a local session that names no shared folder."""

import subprocess
import sys

SCRIPT = """
import sys
from ledgerlake import jobs
from ledgerlake.session import local_session

spark = local_session(cores=2, shuffle_partitions=2)
print("bronze", jobs.stage_bronze(spark, sys.argv[1]).count())
print("months", jobs.late_order_counts(spark, sys.argv[1]).count() > 0)
"""


def test_a_local_session_gets_a_folder_of_its_own(data_dir):
    run = subprocess.run([sys.executable, "-c", SCRIPT, f"{data_dir}/sf0.001"], capture_output=True, text=True, timeout=300)
    assert "bronze 5" in run.stdout and "months True" in run.stdout, run.stderr[-2000:]
