"""A stored layer that goes on growing while its files are merged and its rows removed.

Ingest appends to `<root>/target_table=<t>/batch_id=<b>/`, a folder per batch. Upkeep never touches these
files. It writes the rows it keeps to a new piece, `<root>_merged/piece=<id>/target_table=<t>/`, and then a
new version of the layer's contents, `<root>_contents/version=<n>/`: which pieces hold each table, and which
batches, or single tables of batches, are merged into them. That last write is the only step that readers see.
Before it they read what they read before; a run that breaks off leaves a piece that nothing refers to.

A store without tables of its own, such as the dead letters, is kept as one table.

Files that no longer belong to the layer are not deleted here. A query that began earlier can still read
them; `superseded` names their folders for the storage's own clean-up. One upkeep job runs at a time, and
ingest can run beside it.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwarden.plans.registry_store import latest_version, next_version_path
from formwarden.session import configure

CONTENTS = "target_table string, piece string, batch_id string"
FILE_BYTES = 128 << 20
#: Whether Spark reads partition values such as 2024 as numbers.
GUESSED_TYPES = "spark.sql.sources.partitionColumnTypeInference.enabled"
#: Stands for the table of rows that belong to none.
ONE_TABLE = "all"


def read_partitions(spark: SparkSession, *paths: str, base: str | None = None) -> DataFrame:
    """Parquet folders with all their columns, and partition values as text: a table may be named 2024."""
    reader = spark.read.option("mergeSchema", "true")
    if base:
        reader = reader.option("basePath", base)
    guessed = spark.conf.get(GUESSED_TYPES)
    spark.conf.set(GUESSED_TYPES, "false")
    try:
        return reader.parquet(*paths)
    finally:
        spark.conf.set(GUESSED_TYPES, guessed)


class Merged(NamedTuple):
    """What upkeep took from the appended files: whole batches, and single tables of others as (batch, table)."""

    batches: list[str]
    tables: list[tuple[str, str]]


def _contents(spark: SparkSession, root: str) -> tuple[dict[str, list[str]], Merged]:
    """The tables of each piece, and what is merged into them, by the latest contents."""
    version = latest_version(spark, f"{root}_contents")
    pieces, merged = {}, Merged([], [])
    if version is not None:
        for row in spark.read.schema(CONTENTS).parquet(f"{root}_contents/version={version}").collect():
            if row["piece"] is not None:
                pieces.setdefault(row["piece"], []).append(row["target_table"])
            elif row["target_table"] is None:
                merged.batches.append(row["batch_id"])
            else:
                merged.tables.append((row["batch_id"], row["target_table"]))
    return pieces, merged


def _with_table(rows: DataFrame) -> DataFrame:
    return rows if "target_table" in rows.columns else rows.withColumn("target_table", F.lit(ONE_TABLE))


def _among(tables: list[tuple[str, str]]) -> Column:
    """Whether a row's batch and table are among those given, a table without a name as ''. Batch names have no slash."""
    return F.concat("batch_id", F.lit("/"), F.coalesce("target_table", F.lit(""))).isin(["/".join(t) for t in tables])


def _unmerged(rows: DataFrame, merged: Merged) -> DataFrame:
    rows = _with_table(rows)
    if merged.batches:
        rows = rows.where(~F.col("batch_id").isin(merged.batches))
    return rows.where(~_among(merged.tables)) if merged.tables else rows


def _merged(spark: SparkSession, root: str, pieces: dict[str, list[str]]) -> DataFrame:
    folders = [f"{root}_merged/piece={piece}" for piece in pieces]
    rows = read_partitions(spark, *folders, base=f"{root}_merged")
    current = F.lit(False)
    for piece, tables in pieces.items():
        current |= (F.col("piece") == piece) & F.coalesce("target_table", F.lit("")).isin([table or "" for table in tables])
    return rows.where(current)


def read_layer(spark: SparkSession, root: str, appended: DataFrame | None = None) -> DataFrame:
    """A layer as one table, as it stands now; columns that appends added read as null in older rows.

    appended: the layer's root from read_partitions, where its many folders were listed before."""
    configure(spark)
    pieces, merged = _contents(spark, root)
    rows = _unmerged(read_partitions(spark, root) if appended is None else appended, merged)
    if not pieces:
        return rows
    return rows.unionByName(_merged(spark, root, pieces).drop("piece"), allowMissingColumns=True)


def _files(rows: DataFrame, piece: Column) -> DataFrame:
    """One row per data file: its table, piece and size, and how many rows it has."""
    file = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    return rows.select("target_table", piece.alias("piece"), *file).groupBy("target_table", "piece", "file", "bytes").count()


def layer_files(spark: SparkSession, root: str) -> DataFrame:
    """(target_table, piece, file, bytes, count) of every data file of the layer; piece is null for appended files."""
    configure(spark)
    pieces, merged = _contents(spark, root)
    files = _files(_unmerged(read_partitions(spark, root), merged), F.lit(None).cast("string"))
    return files.unionByName(_files(_merged(spark, root, pieces), F.col("piece"))) if pieces else files


def committed_batches(spark: SparkSession, appended: DataFrame, outcomes_root: str | None) -> list[str]:
    """Batches among a layer's appended rows that are complete: those with outcomes, or all where no outcomes are kept.

    Replayed dead letters have outcomes of their own, beside the others."""
    batches = appended.select("batch_id").distinct()
    if outcomes_root:
        finished = read_partitions(spark, outcomes_root).select("batch_id")
        try:
            finished = finished.union(read_partitions(spark, f"{outcomes_root}_replayed").select("batch_id"))
        except AnalysisException:  # nothing was replayed
            pass
        batches = batches.join(finished.distinct(), "batch_id", "left_semi")
    return [row[0] for row in batches.collect()]


def _matching(rows: DataFrame, wanted: Column | DataFrame) -> DataFrame:
    if isinstance(wanted, DataFrame):
        return rows.join(wanted, wanted.columns, "left_semi")
    return rows.where(wanted)


def _without(rows: DataFrame, unwanted: Column | DataFrame) -> DataFrame:
    if isinstance(unwanted, DataFrame):
        return rows.join(unwanted, unwanted.columns, "left_anti")
    return rows.where(~F.coalesce(unwanted, F.lit(False)))


def merge_files(spark: SparkSession, root: str, outcomes_root: str | None = None, file_bytes: int = FILE_BYTES,
                drop: Column | DataFrame | None = None, tidy: bool = True, appended: DataFrame | None = None) -> bool:
    """Merge appended batches and small files of each table into few files; returns whether anything changed.

    outcomes_root: where ingest records finished batches; others are left for later. Files of at least
    file_bytes stay as they are, unless they hold rows to drop.
    drop: true for the rows that shall no longer belong to the layer, or a table of the keys of such rows.
    tidy: when false, only files of tables that hold rows to drop are written anew, and all others stay as they are.
    appended: as in read_layer.
    """
    configure(spark)
    pieces, merged = _contents(spark, root)
    appended = read_partitions(spark, root) if appended is None else appended
    if not tidy:
        return _drop_rows(spark, root, outcomes_root, file_bytes, drop, pieces, merged, appended)
    complete = committed_batches(spark, appended, outcomes_root)
    new = [batch for batch in complete if batch not in set(merged.batches)]
    rows = _unmerged(appended, merged).where(F.col("batch_id").isin(new))
    files = _files(rows, F.lit(None).cast("string"))
    chosen = set()
    if pieces:
        old = _merged(spark, root, pieces)
        sizes = _files(old, F.col("piece")).groupBy("target_table", "piece").agg(
            F.count(F.lit(1)).alias("n"), F.max("bytes").alias("largest"))
        grown = files.select("target_table").distinct().withColumn("grown", F.lit(True))
        small = sizes.where(F.col("largest") < file_bytes).join(grown, "target_table", "left")
        others = small.groupBy("target_table").agg(F.sum("n").alias("all"))
        found = small.join(others, "target_table").where("grown or all > 1").select("target_table", "piece")
        if drop is not None:
            found = found.union(_matching(old, drop).select("target_table", "piece")).distinct()
        chosen = {(row["target_table"], row["piece"]) for row in found.collect()}
    if not new and not chosen:
        return False
    tables = [(batch, table) for batch, table in merged.tables if batch not in set(complete)]
    _write_anew(spark, root, pieces, chosen, rows, Merged(complete, tables), file_bytes, drop)
    return True


def _drop_rows(spark: SparkSession, root: str, outcomes_root: str | None, file_bytes: int, drop: Column | DataFrame,
               pieces: dict[str, list[str]], merged: Merged, appended: DataFrame) -> bool:
    """Write only those tables of batches and pieces anew that hold rows to drop; returns whether there were any."""
    rows = _unmerged(appended, merged)
    table = F.coalesce("target_table", F.lit("")).alias("target_table")
    found = [tuple(row) for row in _matching(rows, drop).select("batch_id", table).distinct().collect()]
    batches = spark.createDataFrame([(batch,) for batch in {batch for batch, _ in found}], "batch_id string")
    complete = set(committed_batches(spark, batches, outcomes_root)) if found else set()
    found = [(batch, name) for batch, name in found if batch in complete]
    chosen = set()
    if pieces:
        old = _matching(_merged(spark, root, pieces), drop).select("target_table", "piece").distinct()
        chosen = {(row["target_table"], row["piece"]) for row in old.collect()}
    if not found and not chosen:
        return False
    _write_anew(spark, root, pieces, chosen, rows.where(_among(found)), Merged(merged.batches, merged.tables + found),
                file_bytes, drop)
    return True


def _write_anew(spark: SparkSession, root: str, pieces: dict[str, list[str]], chosen: set[tuple[str, str]],
                rows: DataFrame, merged: Merged, file_bytes: int, drop: Column | DataFrame | None) -> None:
    """Write appended rows and the chosen (table, piece) to a new piece, without the rows to drop, and then the new contents."""
    files = _files(rows, F.lit(None).cast("string"))
    taken = {piece: [t for t in tables if (t, piece) in chosen] for piece, tables in pieces.items()}
    taken = {piece: tables for piece, tables in taken.items() if tables}
    if taken:
        again = _merged(spark, root, taken)
        files = files.unionByName(_files(again, F.col("piece")))
        rows = rows.unionByName(again.drop("piece"), allowMissingColumns=True)
    pieces = {piece: [t for t in tables if (t, piece) not in chosen] for piece, tables in pieces.items()}
    wanted = F.least(F.count(F.lit(1)), F.ceil(F.sum("bytes") / file_bytes))
    wanted = files.groupBy("target_table").agg(wanted.cast("int").alias("_files"))
    if drop is not None:
        rows = _without(rows, drop)
    spread = [name for name in ("response_id", "ingested_at", "seq") if name in rows.columns]
    share = F.pmod(F.xxhash64(*spread), F.coalesce("_files", F.lit(1))).alias("_share")
    piece = uuid.uuid4().hex
    dealt = rows.join(wanted, "target_table", "left").select(*rows.columns, share).repartition("target_table", "_share")
    dealt.drop("_share").sortWithinPartitions("target_table", "form_id").write.partitionBy("target_table").parquet(
        f"{root}_merged/piece={piece}")
    try:
        written = [row[0] for row in read_partitions(spark, f"{root}_merged/piece={piece}").select("target_table").distinct().collect()]
    except AnalysisException:  # no row was left
        written = []
    pieces[piece] = written
    contents = [(table, name, None) for name, tables in pieces.items() for table in tables]
    contents += [(None, None, batch) for batch in merged.batches]
    contents += [(table, None, batch) for batch, table in merged.tables]
    spark.createDataFrame(contents, CONTENTS).coalesce(1).write.parquet(next_version_path(spark, f"{root}_contents"))


def superseded(spark: SparkSession, root: str) -> DataFrame:
    """(folder) of everything that no longer belongs to the layer: free for the storage's clean-up.

    These are merged batches, and pieces whose rows were written anew or dropped since."""
    pieces, merged = _contents(spark, root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/", 1).alias("folder")
    old = _with_table(read_partitions(spark, root))
    old = old.where(F.col("batch_id").isin(merged.batches) | _among(merged.tables)).select(folder)
    try:
        written = read_partitions(spark, f"{root}_merged").select(folder).distinct()
    except AnalysisException:  # nothing was merged, or no row was left
        return old.distinct()
    current = _merged(spark, root, pieces).select(folder) if any(pieces.values()) else old.limit(0)
    return old.distinct().union(written.join(current.distinct(), "folder", "left_anti"))
