"""Tables published by separate sessions that share a warehouse."""

import os
import subprocess
import sys

PUBLISH = """
import sys
from quire.plans.cleaning import publish_source_tables_job
from quire.session import build_session
data, scratch = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=4, extra_conf={
    "spark.checkpoint.dir": f"{scratch}/shared", "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
first = publish_source_tables_job(spark, data)
again = publish_source_tables_job(spark, data)
counts = sorted(map(tuple, again.collect()))
assert sorted(map(tuple, first.collect())) == counts
print("counts", counts)
"""


def test_two_sessions_publish_the_same_tables(sf001, tmp_path):
    printed = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", PUBLISH, sf001, str(tmp_path)], capture_output=True, text=True, cwd=tmp_path,
                             env={**os.environ, "PYTHONPATH": ":".join(p for p in sys.path if p)})
        assert run.returncode == 0, run.stderr[-2000:]
        printed.append([line for line in run.stdout.splitlines() if line.startswith("counts")])
    assert printed[0] and printed[0] == printed[1]
