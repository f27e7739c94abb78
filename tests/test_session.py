"""A local session stores results in a scratch folder when no shared folder is set."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from vitalframe.session import work_dir
from vitalframe.sources.sinks import publish
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert publish(spark.range(3), "test").count() == 3
assert work_dir(spark) == work_dir(spark) != ""
"""


def test_scratch_folder_without_setting(tmp_path):
    """The empty settings folder keeps this machine's own defaults away."""
    subprocess.run([sys.executable, "-c", SCRIPT], check=True, timeout=300, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
