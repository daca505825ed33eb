"""A Merkle tree over a dataset: one root that fixes every row, and for each
row a short proof that it belongs to the root.

Rows are numbered by key within their group.  A builder takes an aligned run
of leaves, a power of the fan-out, and appends every node of its subtree to a
log in the order in which nodes are complete (children first).  The place of a
node in such a log follows from its level and number alone, so a proof reads
its siblings from the log directly.  The roots of the runs are the leaves of the next
tier, until one node remains; no task holds more than one run."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import read_parquet
from postlake.session import saved

FAN = 3
# Levels that one builder completes: it takes FAN**LEVELS leaves.
LEVELS = 6
DIGEST = 64


def node_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row's values.  Null is ``-``; others carry their length in
    bytes, so that no two different rows give the same input."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                        F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``number``, counted from 0 within each group in ``order``
    (nulls first), and the group's ``total``.

    Ranges of the sort order are numbered in parallel and shifted by what lies
    before them, so a group of any size is spread over many tasks."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, *group, *order).sortWithinPartitions(*group, *order).withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
    ordered = saved(ordered, "numbered")
    # A row per group and range that holds some of it.
    parts = ordered.groupBy(*group, "_range").agg(F.min("_place").alias("_from"), F.count("*").alias("_n"))
    own = Window.partitionBy(*group)
    parts = parts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_range").alias("_r"), "_from",
        (F.sum("_n").over(own.orderBy("_range")) - F.col("_n")).alias("_before"), F.sum("_n").over(own).alias("total"))
    same = F.col("_range") == F.col("_r")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return ordered.join(parts, same).select(
        *rows.columns, (F.col("_place") - F.col("_from") + F.col("_before")).alias("number"), "total")


def position(level: int, number: int, leaves: int, fan: int = FAN) -> int:
    """Place in the log of node ``number`` of ``level`` over ``leaves`` leaves.

    Before it come all nodes that end at an earlier leaf, and those below it that end at the same leaf."""
    end, place, k, size = min((number + 1) * fan**level, leaves), -1, 0, 1
    while k <= level or size < end:
        place += -(-end // size) if k <= level else (end - 1) // size
        k, size = k + 1, size * fan
    return place


def build_log(leaves: list[str], levels: int | None, fan: int = FAN) -> list[str]:
    """All nodes over ``leaves`` in the order of completion.

    With ``levels`` the tree gets exactly so many levels above the leaves; without, it ends at one node."""
    log: list[str] = []
    if levels is None:
        levels, n = 0, len(leaves)
        while n > 1:
            levels, n = levels + 1, -(-n // fan)
    open_nodes: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        if level < levels:
            open_nodes[level].append(node)
            if len(open_nodes[level]) == fan:
                close(level)

    def close(level: int) -> None:
        children, open_nodes[level] = open_nodes[level], []
        complete(node_hash("".join(children)), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if open_nodes[level]:
            close(level)
    return log


def siblings(log: bytes, leaf: int, leaves: int, levels: int, fan: int = FAN) -> list[str]:
    """The nodes left and right of the path from ``leaf`` to the top of a log, level by level."""
    path, size = [], leaves
    for level in range(levels):
        first = leaf - leaf % fan
        for beside in (range(first, leaf), range(leaf + 1, min(first + fan, size))):
            places = [DIGEST * position(level, i, leaves, fan) for i in beside]
            path.append(b"".join(log[p:p + DIGEST] for p in places).decode())
        leaf, size = leaf // fan, -(-size // fan)
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a node and the nodes beside its path lead to."""
    for left, right in zip(path[::2], path[1::2]):
        node = node_hash(left + node + right)
    return node


def _height(leaves: int, fan: int = FAN) -> int:
    height = 0
    while leaves > 1:
        height, leaves = height + 1, -(-leaves // fan)
    return height


def _runs(nodes: DataFrame, group: list[str], fan: int, levels: int) -> DataFrame:
    """The log of every run of ``fan ** levels`` nodes, with its top node.

    ``nodes`` have the ``group`` columns, ``number``, ``total`` and ``node``; what else they carry stays in ``rows``."""
    size = fan**levels
    rest = [c for c in nodes.columns if c not in (*group, "number", "total")]
    runs = nodes.groupBy(*group, "total", F.floor(F.col("number") / size).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("number", *rest))).alias("rows"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [build_log([r["node"] for r in rows], levels if total > size else None, fan)
                    for rows, total in zip(batch.column("rows").to_pylist(), batch.column("total").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(["".join(x).encode() for x in logs], pa.binary()),
                 pa.array([x[-1] for x in logs])], [*batch.schema.names, "log", "top"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.schema)
    return saved(runs.mapInArrow(build, f"{schema}, log binary, top string"), "merkle-log")


def with_paths(nodes: DataFrame, group: list[str], fan: int = FAN, levels: int = LEVELS) -> DataFrame:
    """``nodes`` with ``top``, the root of their group's tree, and ``path``,
    the nodes left and right of their way to it, level by level."""
    runs = _runs(nodes, group, fan, levels)
    tops = runs.select(*group, F.col("run").alias("number"), F.ceil(F.col("total") / fan**levels).alias("total"),
                       F.col("top").alias("node"))
    if runs.where(F.col("total") > fan**levels).isEmpty():
        above = tops.select(*group, "number", F.col("node").alias("_top"), F.array().cast("array<string>").alias("_above"))
    else:
        above = with_paths(tops, group, fan, levels).select(
            *group, "number", F.col("top").alias("_top"), F.col("path").alias("_above"))
    above = above.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("number").alias("_run"),
                         "_top", "_above")
    same = F.col("run") == F.col("_run")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    whole = runs.drop("top").join(above, same).drop("_run", *[f"_g{i}" for i in range(len(group))])
    item = runs.schema["rows"].dataType.elementType

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                total = row.column("total")[0].as_py()
                log, upper = row.column("log")[0].as_py(), row.column("_above")[0].as_py()
                rows = row.column("rows").flatten()
                n = len(rows)
                height = levels if total > fan**levels else _height(n, fan)
                paths = [siblings(log, k, n, height, fan) + upper for k in range(n)]
                same_for_all = [pa.array([row.column(c)[0].as_py()] * n, row.schema.field(c).type)
                                for c in (*group, "total", "_top")]
                yield pa.RecordBatch.from_arrays(
                    [*same_for_all, *rows.flatten(), pa.array(paths, pa.list_(pa.string()))],
                    [*group, "total", "top", *[f.name for f in item], "path"])

    kinds = ", ".join(f"`{g}` {runs.schema[g].dataType.simpleString()}" for g in group)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in item)
    return whole.mapInArrow(extract, f"{kinds}{', ' * bool(group)}total long, top string, {fields}, path array<string>")


def manifest(rows: DataFrame, group: str, keys: list[str], fan: int = FAN, levels: int = LEVELS) -> DataFrame:
    """``rows`` (with their digest ``node``) and ``subroot``, ``root`` and ``path``.

    Within a group, leaves ascend by ``keys``, nulls first; rows alike in all keys by digest.
    Groups ascend likewise, so null is a group of its own and the first.  A group
    with one row has that leaf as its subroot.  An empty table gives an empty result."""
    trees = saved(with_paths(numbered(rows, [group], [*keys, "node"]), [group], fan, levels), "merkle-paths")
    tops = trees.where("number = 0").select(F.col(group).alias("_group"), F.col("top").alias("node"))
    forest = with_paths(numbered(tops.withColumn("_all", F.lit(0)), ["_all"], ["_group"]), ["_all"], fan, levels)
    forest = forest.select("_group", F.col("top").alias("root"), F.col("path").alias("_last"))
    return trees.join(forest, F.col(group).eqNullSafe(F.col("_group"))).select(
        *rows.columns, F.col("top").alias("subroot"), "root", F.concat("path", "_last").alias("path"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy whose line
    breaks may have been lost still belongs to the root."""
    docs = read_parquet(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.col("text")
    leaves = docs.select(
        "doc_id", "source", row_digest([*map(F.col, columns), text]).alias("node"),
        F.when(lost & text.contains("\n"), row_digest([*map(F.col, columns), F.replace(text, F.lit("\n"), F.lit(""))])
               ).alias("found"))
    return verified(manifest(leaves, "source", ["doc_id"]))


def verified(proofs: DataFrame) -> DataFrame:
    """Fold each row's ``found`` digest (null: its leaf) with its proof and compare with the root."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            folded = [fold(found or node, path) for node, found, path in zip(
                batch.column("node").to_pylist(), batch.column("found").to_pylist(), paths)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "node", "subroot", "root")],
                 pa.array([node_hash("".join(p)) for p in paths], pa.string()), pa.array(folded, pa.string())],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    kind = proofs.schema["doc_id"].dataType.simpleString()
    return proofs.select("doc_id", "node", "found", "subroot", "root", "path").mapInArrow(
        check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
