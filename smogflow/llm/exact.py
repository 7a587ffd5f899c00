"""Exact duplicates: texts that are equal once white space is evened out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import join_groups, settle

WHITE_SPACE = r"[\x20\x09-\x0D]+"

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""


def content_hash(text: Column) -> Column:
    """128 bits of a text's content."""
    return F.unhex(F.md5(text))


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) by their text; the smallest id of a group stays.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty.  Rows are
    grouped by ``digest`` of that text.  Where several rows share a digest
    their bytes are compared, and a digest that different texts share is
    divided by the texts themselves.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Rows that repeat a ``doc_id`` together with
    its text get the same answer; a null id is never the one that stays unless
    its whole group has none.  Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    texts = documents.select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text")))
    keys = settle(texts.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")))
    groups = settle(_groups(keys, "digest"))
    total = keys.count()

    shared = groups.filter("group_size > 1").select("digest")
    alike = texts.join(shared, "digest", "left_semi")
    mixed = settle(
        alike.groupBy("digest")
        .agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .filter("low != high")
        .select("digest")
    )
    found = join_groups(keys, groups, "digest", "group_size", total)
    if not mixed.isEmpty():
        apart = settle(texts.join(mixed, "digest", "left_semi").withColumn("text_sha256", F.sha2("text", 256)))
        divided = join_groups(apart, _groups(apart, "text"), "text", "group_size", total)
        found = found.join(mixed, "digest", "left_anti").unionByName(divided.drop("text"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _groups(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
