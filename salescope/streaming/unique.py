"""Keep a purchase table free of redelivered copies while purchases stream in.

The queue delivers at least once, so a purchase can land again hours or weeks
later. The stream remembers a digest of every purchase it has passed on, in
Spark's state store and without a time limit: 32 bytes each, spread over the
cluster by digest, so popular games do not crowd one task. On long runs use
the RocksDB state store (``session.configure_for_scale``), which keeps the
state on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salescope.schemas import PAYLOAD_FIELDS
from salescope.sources import landing


def purchase_digest() -> Column:
    """Equal for copies of a purchase: all fields but the stored date, nulls apart from empty text.

    A missing payload differs from one whose fields are all null. Prices count
    by value, so 0.0 equals -0.0.
    """
    values = {name: F.col(f"payload.{name}") + 0.0 if kind == DoubleType() else F.col(f"payload.{name}") for name, kind in PAYLOAD_FIELDS}
    fields = [value.alias(name) for name, value in values.items()]
    payload = F.when(F.col("payload").isNotNull(), F.struct(*fields)).alias("payload")
    content = F.struct("event_id", "source", F.unix_micros("event_ts").alias("event_ts"), "entity_id", payload)
    return F.unhex(F.sha2(F.to_json(content), 256))


def start_unique_purchases(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Land each purchase of a stream once, with ``event_date`` as the UTC date of ``event_ts``.

    A batch that is repeated after a crash starts from the same state and
    replaces its own files, so nothing is lost or doubled.
    """
    landing.create_landing_table(events.sparkSession, path)
    fresh = events.withColumn("event_date", F.to_date("event_ts")).withColumn("digest", purchase_digest()).dropDuplicates(["digest"]).drop("digest")

    def run(batch: DataFrame, batch_id: int) -> None:
        landing.write_batch(batch, path, batch_id)

    writer = fresh.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
