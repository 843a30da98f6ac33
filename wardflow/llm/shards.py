"""Texts dealt to a fixed number of shards of nearly equal bytes.

Equal texts stay together. The groups of equal texts are balanced by repeated
differencing: the two partial partitions of largest spread are joined so that the
heavy side of one meets the light side of the other, until a single one is left.

Differencing runs over a bounded number of items. A group that holds more than a
fixed share of all bytes is an item of its own; smaller ones are hashed to bundles
first. Each bundle is small beside a shard, so the balance doesn't suffer.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardflow.llm.frames import saved

ROW_BYTES = 8      # counted for each row besides its text
BUNDLES = 512      # items for each shard that small groups are hashed to


def differenced(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, by repeated differencing of partial partitions.

    A partition is a list of sums in falling order. Joining two adds the largest
    sum of one to the smallest of the other, and so on; the orders are kept, and
    the items' shards are read from them backwards at the end.
    """
    n = len(sizes)
    if not n:
        return np.zeros(0, np.int64)
    sums: list[np.ndarray] = []
    for size in sizes.tolist():
        single = np.zeros(shards, np.int64)
        single[0] = size
        sums.append(single)
    heap = [(-size, item) for item, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    joined = []   # left, right, order: place k of the result is place order[k] of left
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sums[left] + sums[right][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        sums[left] = sums[right] = None
        heapq.heappush(heap, (int(both[-1] - both[0]), n + len(joined)))
        sums.append(both)
        joined.append((left, right, order))
    places = {heap[0][1]: np.arange(shards)}   # the shard that each place of a partition ends in
    for node in range(n + len(joined) - 1, n - 1, -1):
        left, right, order = joined[node - n]
        here = np.empty(shards, np.int64)
        here[order] = places.pop(node)
        places[left], places[right] = here, here[::-1]
    return np.array([places[item][0] for item in range(n)])


def write_shards(documents: DataFrame, path: str, shards: int = 24, bundles: int = BUNDLES) -> None:
    """Writes documents to a new folder, one sub-folder `shard=0`, ... for each shard.

    Shards hold nearly the same number of bytes: the UTF-8 length of `text` and 8
    for each row; a null text has none. Rows with equal texts share a shard, null
    texts too, so a text whose copies outweigh a shard has one to itself and the
    other shards are equal among themselves. Repeated rows are kept, and so are
    all columns but one named `shard`, whose place the shard's number takes. An
    empty table gives an empty folder.

    No text is shuffled: every task writes its rows to their shards' folders. The
    sizes of at most 2 * shards * bundles items pass through the driver.
    """
    most = shards * bundles
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    text_hash = F.xxhash64("text")   # texts that share a hash only stay together
    groups = saved(documents.groupBy(text_hash.alias("item")).agg(F.sum(size).alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = groups.where(F.col("bytes") > total / most)   # fewer than `most` groups
    small = (groups.where(F.col("bytes") <= total / most)
             .groupBy(F.pmod(F.xxhash64("item"), F.lit(most)).alias("item")).agg(F.sum("bytes").alias("bytes")))
    items = (large.withColumn("large", F.lit(True)).unionByName(small.withColumn("large", F.lit(False)))
             .orderBy("bytes", "item", "large").toPandas())
    items["shard"] = differenced(items.pop("bytes").to_numpy(np.int64), shards)
    places = documents.sparkSession.createDataFrame(
        [(bool(r.large), int(r.item), int(r.shard)) for r in items.itertuples()], "large boolean, _item long, shard int")
    own, bundled = (F.broadcast(places.where(F.col("large") == kind).select(F.col("_item").alias(key), F.col("shard").alias(to)))
                    for kind, key, to in ((True, "_text", "_own"), (False, "_bundle", "_bundled")))
    (documents.drop("shard").withColumn("_text", text_hash).withColumn("_bundle", F.pmod(F.xxhash64("_text"), F.lit(most)))
     .join(own, "_text", "left").join(bundled, "_bundle", "left")
     .withColumn("shard", F.coalesce("_own", "_bundled")).drop("_text", "_bundle", "_own", "_bundled")
     .write.partitionBy("shard").parquet(path))


def read_shards(written: DataFrame, *columns: Column | str) -> DataFrame:
    """Columns of a folder of shards, read as a table: all, or the given ones, with
    `shard` and `slot`, a row's place in its shard as it lies there, gapless from 0."""
    rows = written.select(*(columns or [c for c in written.columns if c not in ("shard", "slot")]), "shard",
                          F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = written.groupBy("shard", F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    before = W.partitionBy("shard").orderBy("_file").rowsBetween(W.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return rows.join(files, "_file").withColumn("slot", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")
