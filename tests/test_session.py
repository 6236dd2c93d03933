import os
import subprocess
import sys

SCRIPT = """
from tallyho.session import build_session, checkpoint_root, stage
spark = build_session(master="local[1]")
assert stage(spark.range(3), "numbers").count() == 3
assert checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_a_local_session_stages_tables_without_the_checkpoint_setting(tmp_path):
    """In a process of its own with empty settings, since a session's checkpoint folder can't be unset."""
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
