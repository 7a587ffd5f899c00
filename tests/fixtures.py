"""Hand-computed boundary case: times in milliseconds from 2024-01-01 12:00:00 UTC.

The readings are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

from smogflow import schemas

BASE = datetime(2024, 1, 1, 12, 0, 0, tzinfo=timezone.utc)


def at(ms: int) -> datetime:
    return BASE + timedelta(milliseconds=ms)


def day(ms: int) -> str:
    return at(ms).strftime("%d/%m/%y")


# (seq, ms, stationId, stationLocation, co, o3, no2)
GAS = [
    (1, 0, "E1", "Ptuj", 1, 1, 1),
    (2, 0, "E2", "Ptuj", 101, 49, 39),
    (3, 86_400_000, "E1", "Ptuj", 50, 20, 20),
]

# (seq, ms, stationId, stationLocation, pm10)
PM = [
    (1, -300_000, "E1", "Ptuj", 5),
    (2, 0, "E1", "Ptuj", 10),
    (3, 300_000, "E1", "Ptuj", 11),
    (4, 300_001, "E1", "Koper", 10),
    (5, 1_800_000, "E1", "Ptuj", 7),
    (6, 1_800_001, "E1", "NG Grčna", 29),
    (7, 1_800_002, "E3", "Koper", 3),
]


def gas_rows(rows=GAS):
    return [
        (seq, at(ms), 0, seq, sid, sid, "1.5", "2.5", loc, day(ms), day(ms), co, o3, no2)
        for seq, ms, sid, loc, co, o3, no2 in rows
    ]


def pm_rows(rows=PM):
    return [
        (seq, at(ms), 0, seq, sid, sid, "1.5", "2.5", loc, day(ms), day(ms), pm10)
        for seq, ms, sid, loc, pm10 in rows
    ]


def gas_df(spark, rows=GAS):
    return spark.createDataFrame(gas_rows(rows), schema=schemas.GAS_HISTORY)


def pm_df(spark, rows=PM):
    return spark.createDataFrame(pm_rows(rows), schema=schemas.PM_HISTORY)


def write_one_file_per_row(spark, df, folder):
    """Append each row of ``df`` (in seq order) to ``folder`` as its own parquet file.

    A file stream source takes files in modification order, so with one file
    per trigger each row becomes its own micro-batch, in seq order.
    """
    for row in df.orderBy("seq").collect():
        spark.createDataFrame([row], schema=df.schema).coalesce(1).write.mode("append").parquet(folder)
    return folder
