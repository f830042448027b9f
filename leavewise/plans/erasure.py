"""Erasing former employees from the stored layers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from leavewise.operators.erasure import erasable_staff, record_digest, split_erasable
from leavewise.plans.pipeline import LayerPaths, run_gold
from leavewise.sources import storage
from leavewise.sources.snapshots import complete_snapshot_dates, finish_replacements, snapshot_path, snapshot_write


def erase_former_employees(current: DataFrame, paths: LayerPaths, cutoff: str) -> list[str]:
    """Erase the records of employees who left on or before ``cutoff`` from every
    bronze, silver and quarantine snapshot and publish the gold report anew.

    Digests of the erased bronze records are stored first: later bronze runs
    leave those records out, even if they are sent again. Then each snapshot that
    holds such records is replaced by one without them. A run that stopped
    midway loses nothing and is completed by running it again.

    This library deletes no folders that an earlier run made. The replaced
    snapshots, returned as a list of folders, still hold the erased records until
    the deployment clears them.
    """
    spark = current.sparkSession
    ids, names = erasable_staff(storage.materialize(current), cutoff)
    ids, names = storage.write_and_read(ids, "erasable-ids"), storage.write_and_read(names, "erasable-names")
    layers = [paths.bronze, paths.silver, paths.quarantine]
    found = []
    for layer in layers:
        finish_replacements(spark, layer)
        for date in complete_snapshot_dates(spark, layer):
            kept, erased = split_erasable(spark.read.parquet(snapshot_path(layer, date)), ids, names)
            if erased.head(1):
                found.append((layer, date, kept))
                if layer == paths.bronze:
                    erased.select(record_digest().alias("digest")).write.parquet(f"{paths.erased}/{date}-{uuid.uuid4().hex[:12]}")
    for layer, date, kept in found:
        snapshot_write(kept, layer, date)
    if complete_snapshot_dates(spark, paths.silver):
        run_gold(spark, paths)
    return [f"{layer}/_replaced/{name}" for layer in layers for name, _ in storage.list_dir(spark, f"{layer}/_replaced")]
