import subprocess
import sys
from datetime import datetime

import pytest

from tripflow import cli
from tripflow.sources.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cli_rejects_bad_arguments():
    assert cli.main(["clean", "/nonexistent", "2016-3"]) == 1
    assert cli.main(["clean", "/nonexistent"]) == 1
    assert cli.main(["load", "/a", "/b", "2016-13"]) == 1


def test_store_settings_reach_the_session(monkeypatch):
    # Made-up credentials.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "key-for-test")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "secret-for-test")
    # A session takes these settings only when its JVM starts, so it needs a process of its own.
    script = """
from pyspark.sql import SparkSession
from tripflow.cli import store_settings
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
spark = builder.config(map=store_settings("http://store.example:9000")).getOrCreate()
conf = spark.sparkContext._jsc.hadoopConfiguration()
names = ["endpoint", "access.key", "secret.key", "path.style.access", "connection.ssl.enabled", "impl"]
print("settings", *[conf.get("fs.s3a." + name) for name in names])
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=120, check=True)
    line = next(x for x in done.stdout.splitlines() if x.startswith("settings"))
    assert line.split()[1:] == ["http://store.example:9000", "key-for-test", "secret-for-test", "true", "false",
                                "org.apache.hadoop.fs.s3a.S3AFileSystem"]
    assert cli.store_settings(None) == {}
