import csv
import random

import pytest
from pyspark.sql import types as T

from salescope.sources.catalog_csv import read_catalog_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("more", T.StringType())])


@pytest.fixture
def small_parts(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "97")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_many_tasks_share_one_file(spark, tmp_path, small_parts, end, quoting):
    draw = random.Random(5)
    pieces = ["a", "é", ",", '"', "\n", '"\n"', "\n\n", '",\n', "\r\n", "word ", "x" * 60, "\n" * 150]  # texts made up for the test
    rows = [(k, "t" + "".join(draw.choices(pieces, k=draw.randrange(9))), "m" + "".join(draw.choices(pieces[:10], k=3))) for k in range(120)]
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end, quoting=quoting)
        writer.writerows([("id", "text", "two\nlines" * 20), *rows])
    got = read_catalog_csv(spark, str(tmp_path / "one.csv"), SCHEMA)
    assert sorted(map(tuple, got.collect())) == rows
    assert got.rdd.getNumPartitions() > 10


def test_quotes_within_plain_fields_are_text(spark, tmp_path, small_parts):
    lines = [f'{k},5" pipe,"two\nlines"' for k in range(40)]
    (tmp_path / "one.csv").write_text("\n".join(["id,text,more", *lines]))
    got = read_catalog_csv(spark, str(tmp_path / "one.csv"), SCHEMA)
    assert sorted(map(tuple, got.collect())) == [(k, '5" pipe', "two\nlines") for k in range(40)]
