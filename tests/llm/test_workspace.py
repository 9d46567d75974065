import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from salescope.llm import katz, near_dedup
from salescope.llm.tables import Workspace


def test_only_the_named_part_is_dropped(spark):
    space = Workspace(spark, "drop")
    numbers = space.save(spark.range(10).select((F.col("id") % 2).cast("string").alias("kind"), "id"), "numbers", "kind")
    other = space.save(spark.range(3), "other")
    space.drop(numbers, "kind=0")
    assert sorted(r.id for r in numbers.where("kind = '1'").collect()) == [1, 3, 5, 7, 9]
    space.drop(numbers)
    assert other.count() == 3


def test_language_model_drops_tables_it_no_longer_reads(spark, monkeypatch):
    made = []
    monkeypatch.setattr(katz, "Workspace", lambda *a: made.append(Workspace(*a)) or made[-1])
    docs = spark.createDataFrame([(k, f"some words here {k}") for k in range(20)], "doc_id long, text string")
    assert katz.score_documents(docs, F.col("doc_id") > 3).count() == 20
    left = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(made[0].path).select("path").collect()
    assert left and not [f.path for f in left if "requests" in f.path or "-pairs" in f.path]


def test_language_model_reads_packed_rows_in_small_batches(spark, monkeypatch):
    """A packed row can have megabytes, so thousands of them at a time would fill an executor's memory."""
    name, rows = "spark.sql.parquet.columnarReaderBatchSize", {}
    before, save = spark.conf.get(name), Workspace.save

    def watched(self, df, table, *parts):
        rows[table] = int(spark.conf.get(name))
        return save(self, df, table, *parts)

    monkeypatch.setattr(Workspace, "save", watched)
    monkeypatch.setattr(katz, "VOCABULARY", 2)
    docs = spark.createDataFrame([(k, f"some words here {k}") for k in range(20)], "doc_id long, text string")
    assert katz.score_documents(docs, F.col("doc_id") > 3).count() == 20
    assert max(rows[table] for table in ("rare-table", "pairs", "pair-sums")) <= 16
    assert spark.conf.get(name) == before


def test_language_model_sums_have_one_row_per_text(spark, monkeypatch):
    """With a row for each bucket that a text asks, their number would grow with the square of the input."""
    kept, save = {}, Workspace.save
    monkeypatch.setattr(Workspace, "save", lambda self, df, name, *parts: kept.setdefault(name, save(self, df, name, *parts)))
    monkeypatch.setattr(katz, "BUCKET_BYTES", 4000)
    docs = spark.createDataFrame([(k, " ".join(f"w{j}" for j in range(400))) for k in range(20)], "doc_id long, text string")
    assert katz.score_documents(docs, F.col("doc_id") > 3).count() == 20
    assert 0 < kept["pair-sums"].count() <= 20


def test_near_duplicate_search_reads_texts_in_small_batches(spark, monkeypatch):
    rows, save = {}, Workspace.save

    def watched(self, df, table, *parts):
        rows.setdefault(table, []).append(max(int(spark.conf.get(name)) for name in (
            "spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")))
        return save(self, df, table, *parts)

    monkeypatch.setattr(Workspace, "save", watched)
    docs = spark.createDataFrame([(k, f"the same few words in every text {k % 3}") for k in range(9)], "doc_id long, text string")
    assert near_dedup.label_near_duplicates(docs).where("kept").count() == 3
    assert max(rows["sets"] + rows["texts"] + rows["links"]) <= 256


def test_sketching_takes_bounded_memory():
    """Workers share an executor's memory with its heap, so a batch is worked on in small parts."""
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(50_000)}" for _ in range(400)) for _ in range(2000)]
    batch = pa.RecordBatch.from_pydict({"row": list(range(2000)), "doc_id": list(range(2000)), "text": texts})
    tracemalloc.start()
    try:
        sketched = sum(part.num_rows for part in near_dedup._sketches(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sketched == 2000
    assert peak < 40 << 20
