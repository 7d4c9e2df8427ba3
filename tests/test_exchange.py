"""CSV files: lossless round trips, and imports of files with malformed records."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from claimwise.plans import exchange
from claimwise.plans.healthcare_sql import PROVIDER_FEATURES_SQL
from claimwise.sources.files import csv_import, csv_sink, csv_source

from support import assert_matches_sql

TEXTS = [None, "", " a ", "a,b", 'q"q', '"', '""', "a\nb", "a\r\nb", "a\rb", "\\", 'a\\"', "\t", "é ", "None", "#c", "\n"]


def test_round_trip_keeps_every_value(spark, tmp_path):
    doubles = [0.1 + 0.2, 1e-300, None, math.inf, -0.0, 5e-324]
    rows = [(i, t, doubles[i % len(doubles)]) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "id int, text string, number double")
    for name in ("out", "again"):  # the second export is that of the rows read back
        csv_sink(frame, str(tmp_path / name))
        frame = csv_source(spark, str(tmp_path / name), frame.schema)
        assert repr(sorted(tuple(r) for r in frame.collect())) == repr(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exported_features_equal_the_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches_sql(exchange.provider_features_csv_export(spark, data_dir), data_dir, PROVIDER_FEATURES_SQL)


def test_import_finds_columns_by_name_and_sets_malformed_records_aside(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,text,n\n1," a ""b"", c",5\n2,"x\ny",NA\n3,none,x\n4,"",7,more\n5,"N/A",1\n', newline="")
    (tmp_path / "b.csv").write_text('n,id,text\r\n8,6,é \r\n9,7\r\n"null",8,None\r\n', newline="")
    rows, malformed = csv_import(spark, str(tmp_path), {"id": T.LongType(), "text": T.StringType(), "n": T.IntegerType()})
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, ' a "b", c', 5), (2, "x\ny", None), (3, "none", None), (5, None, 1), (6, "é ", 8), (8, None, None)]
    assert sorted(r.record.strip() for r in malformed.collect()) == ['4,"",7,more', "9,7"]


def test_import_without_a_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2\n")
    rows, _ = csv_import(spark, str(tmp_path), {"id": T.LongType(), "n": T.IntegerType()})
    with pytest.raises(Exception, match="no header in"):
        rows.collect()
