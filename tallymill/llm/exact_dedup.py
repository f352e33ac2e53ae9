"""Exact deduplication using an extendible hash index on shared storage. No Python runs on the executors.

Each text is keyed by its hash, and a directory maps hash prefixes to buckets. Each bucket is handled
by one task, and only texts whose hash occurs more than once are shuffled to it. The task compares
texts with the same hash byte for byte, so a hash collision never merges different texts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    least,
    lit,
    pmod,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.llm.columns import unused_column_name
from tallymill.operators.joins import join_lookup
from tallymill.storage.scratch import ScratchTable, materialize, materialize_and_count

KEY_BITS = 62
MAX_KEYS_PER_BUCKET = 100_000
# Keys with more rows than this are salted across overflow pages, which other tasks process.
PAGE_ROWS = 64


def find_exact_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    max_keys_per_bucket: int = MAX_KEYS_PER_BUCKET,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``(key, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are compared byte for byte, and null is treated as empty. Each duplicate group keeps the row
    with the largest ``key`` (null sorts lowest), and ``keep_id`` is that key. Rows with the same key and
    text each count towards ``group_size`` and get the same result, so every copy of a retained row is
    marked ``kept``. Other columns are ignored, and empty input gives empty output.
    """
    hashed_df = _hash_texts(docs, text, key, key_bits)
    entries = materialize(
        hashed_df.select("id", "hash", sha2("text", 256).alias("text_sha256")),
        "text-entries",
    )
    matches_df = _resolve_hash_matches(
        hashed_df, build_index(entries, max_keys_per_bucket, key_bits)
    )
    joined_df = entries.join(
        matches_df,
        expr("id <=> member AND hash = member_hash AND text_sha256 = member_sha256"),
        "left",
    ).withColumn("keep_id", coalesce("keep_id", "id"))
    return joined_df.select(
        col("id").alias(key),
        "keep_id",
        coalesce("group_size", lit(1)).alias("group_size"),
        expr("id <=> keep_id").alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the rows that :func:`find_exact_duplicates` marks as ``kept``.

    All columns are preserved. If several rows share the retained key and text, only one is kept.
    """
    hashed_df = _hash_texts(docs, text, key, KEY_BITS)
    matches_df = _resolve_hash_matches(hashed_df, build_index(hashed_df.select("hash")))
    duplicates_df = materialize(
        matches_df.filter("NOT member <=> keep_id OR repeats > 1").selectExpr(
            "member", "member_hash", "member <=> keep_id AS repeated"
        ),
        "copies",
    )
    doc_hash = _text_hash(_null_to_empty(docs[f"`{text}`"]), KEY_BITS)
    join_condition = docs[f"`{key}`"].eqNullSafe(duplicates_df["member"]) & (
        doc_hash == duplicates_df["member_hash"]
    )
    unique_df = docs.join(duplicates_df, join_condition, "left_anti")
    if duplicates_df.filter("repeated").isEmpty():
        return unique_df
    repeated_df = docs.join(
        duplicates_df, join_condition & duplicates_df["repeated"], "left_semi"
    )
    hash_col = unused_column_name(docs)
    return unique_df.union(
        repeated_df.withColumn(hash_col, doc_hash)
        .dropDuplicates([key, hash_col])
        .drop(hash_col)
    )


def build_index(
    entries: DataFrame,
    max_keys_per_bucket: int = MAX_KEYS_PER_BUCKET,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Materialize a ``(bucket, hash, rows)`` index of the ``hash`` column, partitioned by bucket and sorted."""
    keys, key_count = materialize_and_count(
        entries.groupBy("hash").agg(count("*").alias("rows")), "text-keys"
    )
    # Start with enough buckets to hold all keys and to avoid leaving tasks idle.
    min_buckets = max(
        key_count / max_keys_per_bucket, 4 * _num_shuffle_partitions(entries)
    )
    directory, depth = grow_directory(
        keys,
        min(key_bits, math.ceil(math.log2(min_buckets))),
        max_keys_per_bucket,
        key_bits,
    )
    bucketed_df = keys.withColumn("slot", shiftright("hash", key_bits - depth)).join(
        directory, "slot"
    )
    index_df = (
        bucketed_df.select("bucket", "hash", "rows")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "hash")
    )
    return materialize(index_df, "text-index")


def grow_directory(
    keys: DataFrame, depth: int, max_keys_per_bucket: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Return the ``(slot, bucket)`` directory and global depth at which no bucket exceeds ``max_keys_per_bucket``.

    A bucket id is a 1 bit followed by the common prefix of its keys, so it also encodes the local
    depth. The directory doubles while any bucket is overfull. An overfull bucket splits into one bucket
    per new slot; for any other bucket, both new slots keep pointing to it.
    """
    spark = keys.sparkSession
    directory = spark.range(2**depth).selectExpr(
        "id AS slot", f"id + {2**depth}L AS bucket"
    )
    scratch = ScratchTable(spark, "text-directory")
    while depth < key_bits:
        slot_counts = keys.groupBy(
            shiftright("hash", key_bits - depth).alias("slot")
        ).count()
        # Only a bucket whose local depth equals the global depth can be overfull, and it has a single slot.
        overfull_slots = slot_counts.filter(col("count") > max_keys_per_bucket)
        if overfull_slots.isEmpty():
            break
        depth += 1
        directory = scratch.save(
            directory.join(overfull_slots, "slot", "left")
            .selectExpr(
                "explode(array(2 * slot, 2 * slot + 1)) AS slot",
                "bucket",
                "count IS NOT NULL AS split",
            )
            .selectExpr("slot", f"if(split, slot + {2**depth}L, bucket) AS bucket")
        )
    return directory, depth


def _resolve_hash_matches(hashed_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return one row per distinct id and text among rows that share a hash, with its group's keep id and size."""
    num_pages = least(
        ceil(col("rows") / PAGE_ROWS), lit(_num_shuffle_partitions(hashed_df))
    )
    # Salt with the partition id too: it spreads out identical rows and is stable across task retries.
    salted_df = (
        hashed_df.withColumn("salt", xxhash64("id", spark_partition_id()))
        .join(materialize(index_df.filter("rows > 1"), "shared-keys"), "hash")
        .select(
            "bucket",
            pmod("salt", num_pages).alias("page"),
            "hash",
            "text",
            "id",
            (num_pages > 1).alias("overflows"),
        )
        .repartition("bucket", "page")
    )
    hash_window = Window.partitionBy("bucket", "page", "hash").orderBy(
        "text", desc("id")
    )
    is_new_text = ~col("text").eqNullSafe(lag("text").over(hash_window))
    running_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chained_df = materialize(
        salted_df.withColumn("opens", is_new_text).select(
            "hash",
            "page",
            count_if("opens").over(running_window).alias("link"),
            "id",
            "opens",
            when(col("opens"), sha2("text", 256)).alias("member_sha256"),
            when(col("opens") & col("overflows"), col("text")).alias("text"),
        ),
        "text-chains",
    )
    # Merge groups across pages. Only one text per (page, link) is compared, and a hash has no more
    # pages than there are shuffle partitions.
    text_window = Window.partitionBy(
        "hash", "text", when(col("text").isNull(), col("link"))
    )
    groups_df = (
        chained_df.groupBy("hash", "page", "link")
        .agg(F.max("id").alias("head"), count("*").alias("size"))
        .join(
            chained_df.filter("opens").select(
                "hash", "page", "link", "member_sha256", "text"
            ),
            ["hash", "page", "link"],
        )
        .select(
            "hash",
            "page",
            "link",
            "member_sha256",
            F.max("head").over(text_window).alias("keep_id"),
            F.sum("size").over(text_window).alias("group_size"),
        )
    )
    return (
        join_lookup(
            chained_df.select("hash", "page", "link", "id"),
            groups_df,
            ["hash", "page", "link"],
        )
        .groupBy(
            col("id").alias("member"),
            col("hash").alias("member_hash"),
            "member_sha256",
            "keep_id",
            "group_size",
        )
        .agg(count("*").alias("repeats"))
    )


def _hash_texts(docs: DataFrame, text: str, key: str, key_bits: int) -> DataFrame:
    texts_df = docs.select(
        docs[f"`{key}`"].alias("id"), _null_to_empty(docs[f"`{text}`"]).alias("text")
    )
    return texts_df.withColumn("hash", _text_hash(col("text"), key_bits))


def _null_to_empty(column: Column) -> Column:
    return coalesce(column, lit(""))


def _text_hash(text: Column, key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(text), 64 - key_bits)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
