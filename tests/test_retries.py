"""A refresh gives the same rows when task attempts fail and are retried."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import datetime as dt, json, sys, tempfile
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from tripmart.period import Period
    from tripmart.plans import refresh
    from tripmart.sources import mart
    from tripmart.sources.parquet import TRIPS_SCHEMA, read_trips

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", work + "/wh")
             .getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    def fail_first_attempt(batches):
        # Every task's first attempt dies after reading, as if its executor were lost.
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")
        yield from batches

    trips = read_trips(spark, sys.argv[1])
    flaky = trips.repartition(4).mapInPandas(fail_first_attempt, TRIPS_SCHEMA)
    at = dt.datetime(2015, 9, 8, 3, tzinfo=dt.timezone.utc)
    period = Period("2015-09-01", "2015-09-07")
    results = []
    for name, source in (("clean", trips), ("flaky", flaky)):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{work}/{name}'")
        refresh.refresh(spark, source, f"{name}.s", period, processed_at=at)
        rows = mart.read_mart(spark, f"{name}.s").toPandas().sort_values(["pickup_date", "pickup_ntaname"], na_position="first")
        results.append(rows.reset_index(drop=True).to_json(date_format="iso"))
    print(json.dumps({"same": results[0] == results[1], "rows": len(json.loads(results[0])["trip_count"])}))
    """
)


def test_refresh_survives_failed_attempts(sf001, tmp_path):
    script = tmp_path / "retry.py"
    script.write_text(SCRIPT)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]))
    out = subprocess.run(
        [sys.executable, str(script), os.path.join(sf001, "trips.parquet")],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
    )
    last = [line for line in out.stdout.splitlines() if line.startswith("{")]
    assert last, out.stderr[-3000:]
    assert "\"same\": true" in last[-1]
