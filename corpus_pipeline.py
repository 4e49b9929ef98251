"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages but the last preserve their input columns, regardless of name, and recompute ``n_chars``
where the text changed. Each stage's output is checkpointed to Parquet and read back, so losing an
executor only recomputes part of one stage. Every stage returns empty output for empty input, and
no stage enforces a maximum text length by truncating.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm.line_dedup import drop_frequent_lines
from meterlab.llm.minhash_dedup import MinHashConfig, drop_near_duplicates
from meterlab.llm.mixing import mix_documents
from meterlab.llm.quality_rules import drop_rejected
from meterlab.llm.queries import STANDARD_MIX, build_packed_pieces, read_corpus_table
from meterlab.sources import storage
from meterlab.sources.scratch import write_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts fail as too short. Null ids and sources are allowed, and duplicate rows
    are kept or dropped together.
    """
    return drop_rejected(docs, host="source")


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents.

    Every row is kept and counted, regardless of id. Null texts and texts with all their lines
    removed become empty strings.
    """
    return _with_edited_text(drop_frequent_lines(docs, min_docs=10))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each group of near-duplicates to a single row with the smallest id.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count, preserving document ids.

    Null is treated as its own source, rows with no words are dropped, and duplicate rows count
    separately. At most one text per source is truncated to meet the target.
    """
    return _with_edited_text(mix_documents(docs, STANDARD_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the position of each document piece.

    Every copy of a document is packed, regardless of id. A null or empty text counts as one token.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", strip_shared_lines),
    ("minhash_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    return run_with_checkpoints(
        spark, sf_dir, storage.create_scratch_dir(spark, "pipeline")
    )


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``folder`` and skip completed stages.

    A stage is committed once its ``<stage>.json`` manifest points to its table, so partial output
    from an interrupted run is never read. A checkpoint folder is tied to one input, which must not
    change between runs.
    """
    docs = read_corpus_table(spark, sf_dir)
    input_path = storage.qualify_path(spark, sf_dir)
    for name, stage in STAGES:
        manifest_path = f"{folder}/{name}.json"
        if not storage.exists(spark, manifest_path):
            table = f"{name}-{uuid.uuid4().hex}"
            write_table(stage(spark, docs, sf_dir), f"{folder}/{table}")
            storage.create_json(
                spark, manifest_path, {"input": input_path, "table": table}
            )
        manifest = storage.read_json(spark, manifest_path)
        if manifest["input"] != input_path:
            raise ValueError(f"{folder} holds the results for {manifest['input']}.")
        docs = spark.read.parquet(f"{folder}/{manifest['table']}")
    return docs


def _with_edited_text(edited_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct with the edited ``text``, updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = edited_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        is_unchanged = F.col("text") == F.col("row.text")
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return edited_df.select(row.alias("row")).select("row.*")
