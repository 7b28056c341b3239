"""Streaming jobs on small files built here: duplicates, late lines, restarts and replays."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.sources.tables import TAX_REPORTS
from taxlens.streaming import reports as sr


def _line(rid, no, tin, t, q, a, recv=None):
    return (rid, no, tin, "KKM1", "OP1", t, recv or t, "2710.0", "FUEL", Decimal(q), Decimal("1.00"), Decimal(a), "cash")


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _move_in(spark, staged, source_dir, name):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(staged)
    fs = p.getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(source_dir))
    for st in fs.listStatus(p):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{name}.parquet"))


def test_latest_reports_stream_ignores_lower_revisions_and_replays(spark, tmp_path):
    m = dt.date(2023, 5, 1)
    t = dt.datetime(2023, 6, 10)
    rows1 = [(1, "7", m, 2, t, 5, Decimal("100.00"), Decimal("50.00"), None, None, None)]
    rows2 = [(2, "00000007", m, 1, t + dt.timedelta(days=3), 4, Decimal("90.00"), Decimal("40.00"), None, None, None),
             (1, "7", m, 2, t, 5, Decimal("100.00"), Decimal("50.00"), None, None, None)]
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, rows1, TAX_REPORTS, str(tmp_path / "s1"))
    _move_in(spark, str(tmp_path / "s1"), src, "a")
    sr.latest_reports_stream(spark, src, out, ck)
    _write(spark, rows2, TAX_REPORTS, str(tmp_path / "s2"))
    _move_in(spark, str(tmp_path / "s2"), src, "b")
    got = sr.latest_reports_stream(spark, src, out, ck).collect()
    assert len(got) == 1 and got[0]["report_id"] == 1 and got[0]["revision"] == 2
