"""Word patterns and shared helpers for document DataFrames."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return docs.select(
        doc_id().alias("doc_id"), text_or_empty().alias("text"), *extra_cols
    )


def with_edits(
    texts: DataFrame, edits: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``edits`` to ``texts``, using a shuffle hash join to avoid sorting the texts.

    Edit lists are never broadcast: they grow with the corpus and compress so well that their size
    on disk is a poor estimate of their size in memory.
    """
    return texts.join(edits.hint("shuffle_hash"), list(join_keys), "left")


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` after its first ``n_words`` words."""
    return F.array_join(F.slice(F.split(text, _WORD_END), 1, n_words.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
