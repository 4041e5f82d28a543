"""Declared file tables keep every value; table functions give any number of rows."""

from eventflow.functions.table_functions import register_table_function
from eventflow.plans import sensors
from tests.helpers import write_tables

# Made up: ids with everything that a text file could lose.
ODD_IDS = ["a", " b ", "", "x;y,z", "q\"u'o\"", '""', '"', "l\nb", "c\r\nd", "\r", "back\\slash", "\\", "#c", "null"]


def test_filtered_readings_come_back_exactly(spark, tmp_path):
    rows = [(i, text, 200 + i, i, None) for i, text in enumerate(ODD_IDS)]
    folder = write_tables(spark, str(tmp_path), {"sensor_readings": [*rows, rows[0], (99, "low", 199, 1, None), (98, "x", None, 1, None)]})
    before = {t.name for t in spark.catalog.listTables()}
    got = sensors.sensor_filter_insert(spark, folder).collect()
    assert sorted((r["vc"], r["id"], r["ts"]) for r in got) == [(200 + i, text, i) for i, text in enumerate(ODD_IDS)]
    assert {t.name for t in spark.catalog.listTables()} == before


def test_table_functions_give_none_one_and_many_rows(spark):
    register_table_function(spark, "letters_of", lambda word: ((letter, i) for i, letter in enumerate(word or "")), "letter string, at int")
    words = spark.createDataFrame([(1, ""), (2, "a"), (3, "xyz"), (4, None)], "n int, word string")
    inner = spark.sql("SELECT n, letter, at FROM {words}, LATERAL letters_of(word)", words=words)
    assert sorted(map(tuple, inner.collect())) == [(2, "a", 0), (3, "x", 0), (3, "y", 1), (3, "z", 2)]
    outer = spark.sql("SELECT n, letter FROM {words} LEFT JOIN LATERAL letters_of(word) ON true", words=words)
    assert sorted(r["n"] for r in outer.collect()) == [1, 2, 3, 3, 3, 4]
