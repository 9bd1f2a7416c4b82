"""A plain local session can run jobs that store data."""

import os
import subprocess
import sys


def test_local_session_without_checkpoint_folder(sf0001, tmp_path):
    # A process of its own without default settings, as those may name a folder.
    job = ("from cairn.session import build_session\nfrom cairn.plans import health\n"
           "spark = build_session('local[2]')\nassert spark.conf.get('spark.checkpoint.dir', None) is None\n"
           "rows = health.robust_scale(spark, sys.argv[1]).count()\nassert rows and rows == health.robust_scale(spark, sys.argv[1]).count()\n"
           "spark.stop()\nprint('scaled', rows)")
    done = subprocess.run([sys.executable, "-c", "import sys\n" + job, sf0001], capture_output=True, text=True, timeout=300,
                          env={**os.environ, "SPARK_CONF_DIR": str(tmp_path)})
    assert "scaled" in done.stdout, done.stderr[-2000:]
