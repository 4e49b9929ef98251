"""Line-level deduplication: remove boilerplate such as menus, notices and signatures.

Lines are compared by a normalized *key*: the line trimmed of whitespace, with A-Z lowercased.
A :class:`LineIndex` ingests documents in batches and tracks the document frequency of each key.
It stores sorted runs of 128-bit key hashes with identical bucketing, so a batch can be sort-merge
joined against them without shuffling or sorting any run. All processing runs in the JVM.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm.texts import (
    WHITESPACE,
    ascii_lower,
    doc_id,
    text_or_empty,
    with_edits,
)
from meterlab.operators.joins import skew_aware_lookup
from meterlab.runtime import default_settings, estimate_task_count
from meterlab.sources import storage
from meterlab.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, store, temporary_tables

_RUN_SCHEMA = "line_hash binary, n_docs bigint"
# Join key that identifies a text even when ids are null or duplicated.
_TEXT_KEY = ["id_hash", "text_hash"]
# Lets a sort-merge join reuse the on-disk sort order when each bucket has a single file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_length: int = 1, n_batches: int = 4
) -> DataFrame:
    """Drop every line whose key appears in at least ``min_docs`` documents.

    The corpus is hashed once and added to a temporary index in ``n_batches`` batches, which bounds
    the size of each shuffle without affecting the result. See :meth:`LineIndex.strip` for the output.
    """
    spark = docs.sparkSession
    with storage.temporary_folder(spark, "line-index") as folder:
        index = LineIndex(
            spark, f"{folder}/index", estimate_task_count(docs), min_docs, min_length
        )
        hashed = index.hash_lines(docs).withColumn(
            "batch", F.pmod("id_hash", F.lit(n_batches))
        )
        hashed.write.partitionBy("batch").parquet(f"{folder}/hashes")
        hashed = spark.read.schema(hashed.schema).parquet(f"{folder}/hashes")
        for batch_id in range(n_batches):
            index.add_hashed(str(batch_id), hashed.filter(F.col("batch") == batch_id))
        return index.strip(docs, hashed)


class LineIndex:
    """Incremental index of document frequency per line key, persisted in a directory.

    Each new batch is written as a level-0 run. Once a level has ``runs_per_level`` runs, they are
    compacted into one run at the next level, so the run count is logarithmic in the batch count.
    An update is committed by writing a small manifest of runs, so an interrupted one has no effect.
    The index never deletes files; :meth:`merged_runs` lists the obsolete run directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_buckets: int,
        min_docs: int = 10,
        min_length: int = 1,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self.spark = spark
        self.folder = folder
        self.runs_per_level = runs_per_level
        self.n_buckets = n_buckets
        self.min_docs = min_docs
        self.min_length = min_length
        self._settings = {
            "n_buckets": n_buckets,
            "min_docs": min_docs,
            "min_length": min_length,
        }
        self.batches: list[str] = []
        self.levels: dict[str, int] = {}
        if versions := storage.list_names(spark, f"{folder}/versions"):
            manifest = storage.read_json(spark, f"{folder}/versions/{versions[-1]}")
            if manifest["settings"] != self._settings:
                raise ValueError(
                    f"The index in {folder} was built with {manifest['settings']}."
                )
            self.batches = manifest["batches"]
            self.levels = manifest["levels"]

    def add(self, batch_name: str, docs: DataFrame) -> None:
        """Index a batch, counting each row as one document. No-op if the name is already indexed."""
        self.add_hashed(batch_name, self.hash_lines(docs))

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Compute each row's ``hashes``: one per line, or null where the key is too short."""

        def hash_key(key: Column) -> Column:
            return F.when(F.length(key) >= self.min_length, F.md5(ascii_lower(key)))

        trimmed = F.transform(_lines(), lambda line: F.btrim(line, F.lit(WHITESPACE)))
        return docs.select(*_text_key(), F.transform(trimmed, hash_key).alias("hashes"))

    def add_hashed(self, batch_name: str, hashed: DataFrame) -> None:
        """Like :meth:`add`, but takes the output of :meth:`hash_lines`."""
        if batch_name in self.batches:
            return
        levels = self._compact(
            {**self.levels, self._write_run(self.undecided_keys(hashed)): 0}
        )
        batches = [*self.batches, batch_name]
        manifest = {"settings": self._settings, "batches": batches, "levels": levels}
        storage.create_json(
            self.spark, f"{self.folder}/versions/{len(batches):010}.json", manifest
        )
        self.batches, self.levels = batches, levels

    def undecided_keys(self, hashed: DataFrame) -> DataFrame:
        """Count a batch's ``n_docs`` per ``line_hash``, excluding keys already frequent in a run."""
        keys = hashed.select(
            F.explode(F.array_distinct("hashes")).alias("hash")
        ).dropna()
        counts = keys.groupBy(F.unhex("hash").alias("line_hash")).agg(
            F.count("*").alias("n_docs")
        )
        remaining = counts.repartition(self.n_buckets, "line_hash")
        for run_id in self.levels:
            frequent = self._read_run(run_id).filter(F.col("n_docs") >= self.min_docs)
            remaining = remaining.join(frequent.hint("merge"), "line_hash", "anti")
        return remaining

    def frequent_hashes(self) -> DataFrame:
        """Return the ``line_hash`` of every key that appears in at least ``min_docs`` documents."""
        counts = self._merge_runs(list(self.levels))
        return counts.filter(F.col("n_docs") >= self.min_docs).select("line_hash")

    def strip(self, docs: DataFrame, hashed: DataFrame | None = None) -> DataFrame:
        """Drop lines that are currently frequent in the index. Pass ``hashed`` to skip rehashing.

        Returns the original ``row`` as a struct, the cleaned ``text``, the original line count
        ``n_lines`` and ``n_dropped``. A null or empty text counts as one empty line. Lines with keys
        shorter than ``min_length`` are kept, and a text with all lines dropped becomes empty. Long
        texts are not truncated. Ids may be null or duplicated, and empty input returns no rows.
        """
        hashed = self.hash_lines(docs) if hashed is None else hashed
        lines = hashed.select(
            *_TEXT_KEY, F.posexplode("hashes").alias("line_no", "line_hash")
        )
        lines = lines.dropna().withColumn("line_hash", F.unhex("line_hash"))
        with temporary_tables(self.spark) as materialize:
            frequent = materialize(self.frequent_hashes())
            matches = skew_aware_lookup(
                lines, frequent, ["line_hash"], "semi", _TEXT_KEY
            )
            lines_to_drop = store(
                matches.groupBy(_TEXT_KEY).agg(
                    F.collect_set("line_no").alias("dropped")
                )
            )

        rows = docs.select(*_text_key(), F.struct("*").alias("row"))
        joined = with_edits(rows, lines_to_drop, _TEXT_KEY).select(
            "row", "row.text", "dropped"
        )
        with_lines = joined.withColumns(
            {"lines": _lines(), "dropped": F.ifnull("dropped", F.array())}
        )
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        return with_lines.select(
            "row",
            F.array_join(
                F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
        )

    def merged_runs(self) -> list[str]:
        """List obsolete run directories: already compacted, or left by an uncommitted batch."""
        run_ids = storage.list_names(self.spark, f"{self.folder}/runs")
        return [self._path(run_id) for run_id in run_ids if run_id not in self.levels]

    def _compact(self, levels: dict[str, int], level: int = 0) -> dict[str, int]:
        run_ids = [run_id for run_id in levels if levels[run_id] == level]
        if len(run_ids) < self.runs_per_level:
            return levels
        other_levels = {
            run_id: levels[run_id] for run_id in levels if run_id not in run_ids
        }
        merged_run_id = self._write_run(self._merge_runs(run_ids))
        return self._compact({**other_levels, merged_run_id: level + 1}, level + 1)

    def _merge_runs(self, run_ids: list[str]) -> DataFrame:
        # Read as plain Parquet: on a union of bucketed tables, Spark may skip the shuffle without
        # using a bucketed scan, which would leave a key's counts only partially aggregated.
        counts = self.spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, run_ids))
        by_key = counts.repartition(self.n_buckets, "line_hash").groupBy("line_hash")
        return by_key.agg(F.sum("n_docs").alias("n_docs"))

    def _write_run(self, counts: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        writer = counts.write.bucketBy(self.n_buckets, "line_hash").sortBy("line_hash")
        settings = {**SHUFFLE_CLEANUP_SETTINGS, **_SORTED_BUCKET_SCAN_CONF}
        with self._catalog_name() as table, default_settings(self.spark, settings):
            writer.saveAsTable(table, "parquet", path=self._path(run_id))
        return run_id

    def _read_run(self, run_id: str) -> DataFrame:
        location = self._path(run_id).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark bucketing requires a catalog table."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _path(self, run_id: str) -> str:
        return storage.qualify_path(self.spark, f"{self.folder}/runs/{run_id}")


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _text_key() -> list[Column]:
    hashes = F.xxhash64(doc_id()), F.xxhash64(text_or_empty())
    return [column.alias(name) for column, name in zip(hashes, _TEXT_KEY)]
