import os

from smogflow.__main__ import available_queries, main
from smogflow.plans import readings
from tests.conftest import as_multiset, data_dir


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(available_queries())
    assert {"max_pm10_alerts", "join_late_arrivals", "decode_gas_messages"} <= listed


def test_run_writes_the_result(spark, scratch):
    folder = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch, "alerts")
    assert main(["run", "max_pm10_alerts", "--tables", folder, "--output", out]) == 0
    written = spark.read.parquet(out).collect()
    assert as_multiset(written) == as_multiset(readings.max_pm10_alerts(spark, folder).collect())
