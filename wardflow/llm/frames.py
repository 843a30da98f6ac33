"""Shared steps on DataFrames: written intermediate tables, groups cut into
tiles of bounded size, and connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back.

    Later steps then start from stored rows: nothing is computed twice, and a
    lost executor costs the tasks it was running only.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The `rows` rows of `df` with the smallest hashes of their `key`.

    Only rows under a limit that about twice as many reach are sorted, so that one
    task can take them from all partitions.
    """
    place = F.xxhash64(key)
    share = (2 * rows + 100) / max(df.count(), 1)
    return df.where(place <= min(int(share * 2**64), 2**64 - 1) - 2**63).orderBy(place, key).limit(rows)


def likely_among(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of `df` whose `key` is in `ids`, and a few others.

    Spares a later join from moving rows that can't match. The ids mark bits of
    a map of 2**26 bits, held as at most 2**20 rows of 64 bits each, so what every
    executor gets has a fixed bound; a fuller map only lets more other rows pass.
    """
    place = F.xxhash64(F.col(key).cast("long"))
    word, bit = F.pmod(F.shiftrightunsigned(place, 6), F.lit(2**20)).cast("int"), F.pmod(place, F.lit(64)).cast("int")
    marks = ids.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return (df.withColumns({"_at": word, "_bit": bit})
            .join(F.broadcast(marks), F.expr("_at = _word and getbit(_bits, _bit) = 1"), "left_semi").drop("_at", "_bit"))


def join_spread(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins `rows` to `facts`, a stored table with one row for each key.

    `n` in `facts` tells how many rows have the key. Keys with over a thousandth
    of them all are fewer than a thousand: those go to every executor, and their
    rows stay where they are instead of meeting in one task. `how` is inner or left.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(facts.where(F.col("n") > total / 1000))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(facts.where(F.col("n") <= total / 1000), keys, how)
    return rows.join(hot, keys).unionByName(rest).drop("n")


def in_tiles(df: DataFrame, group: str, row_id: str, most: int) -> DataFrame:
    """Cuts each group into blocks of about `most` rows and pairs the blocks.

    Adds `block` (a row's own block) and `tile_a` <= `tile_b`. Any two rows of a
    group meet in exactly one tile, (their smaller block, their larger block),
    and no tile holds much more than 2 * `most` rows, however large its group.
    """
    large = saved(df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
                  .withColumn("_blocks", F.ceil(F.col("n") / most).cast("int")), "large-groups")
    cut = (join_spread(df, large, [group], "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
           .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int")))
    pair = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                       lambda k: F.struct(F.least("block", k).alias("tile_a"), F.greatest("block", k).alias("tile_b")))
    return cut.withColumn("_tile", F.explode(pair)).select("*", "_tile.*").drop("_tile", "_blocks")


def by_tile(df: DataFrame, group: str) -> DataFrame:
    """Brings the rows of each tile together, one tile after the other."""
    keys = [group, "tile_a", "tile_b"]
    return df.repartition(*keys).sortWithinPartitions(*keys)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in a sorted stream of Arrow batches, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(batch.schema.get_field_index(k))) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if last is not None and tuple(c[0] for c in columns) != last:
            yield pa.Table.from_batches(held)
            held = []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if i:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a-b, the smallest node of each node's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a long, b long): (id, component).

    `component` is the smallest id reachable; ids without a link to another id
    are left out. Links move towards the smallest neighbour in turns, first of
    the larger and then of the smaller neighbours of every node, until each id
    points at its root. Minima are combined before the shuffle and joined back
    without gathering a node's neighbours; every turn is written down.
    """
    low, high = F.least("a", "b").alias("root"), F.greatest("a", "b").alias("id")
    tree = saved(links.where("a <> b").select(high, low).distinct(), "links")
    while True:
        roles = (tree.select("id", F.lit(1).alias("child"), F.lit(0).alias("parent"))
                 .unionAll(tree.select(F.col("root"), F.lit(0), F.lit(1)))
                 .groupBy("id").agg(F.sum("child").alias("child"), F.max("parent").alias("parent")))
        if roles.where("child > 1 or (child = 1 and parent = 1)").isEmpty():
            return tree.select("id", F.col("root").alias("component"))
        # Larger neighbours of a node move to the smallest of its neighbours and itself.
        both = tree.select(F.col("id").alias("u"), F.col("root").alias("v")).unionAll(tree.select(F.col("root"), F.col("id")))
        least = saved(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count_if(F.expr("v > u")).alias("n"))
                      .where("n > 0"), "smallest")
        large = saved(join_spread(both.where("v > u"), least, ["u"])
                      .select(F.col("v").alias("id"), F.col("m").alias("root")).distinct(), "links")
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        least = saved(large.groupBy("id").agg(F.min("root").alias("m"), F.count(F.lit(1)).alias("n")), "smallest")
        small = join_spread(large, least, ["id"])
        tree = saved(small.where("root <> m").select(F.col("root").alias("id"), F.col("m").alias("root"))
                     .unionAll(least.select("id", F.col("m"))).distinct(), "links")
