"""Queries that run the LLM operators on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    xxhash64,
)

from tallymill.llm import (
    chat,
    decontamination,
    exact_dedup,
    extraction,
    language,
    manifest,
    mixing,
    neighbours,
    packing,
    simhash,
    structure_repair,
    token_counts,
    toxicity,
)
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tallymill.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Not cast, so that embeddings keep their precision and benchmarks can use string item ids.
UNCAST_COLUMNS = {"embedding", "item_id"}

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_RATE = 2.0
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns in a table's schema, casting all but ``UNCAST_COLUMNS`` to their declared types."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    columns = (column.split(" ") for column in SCHEMAS[name].split(", "))
    return table.select(
        *(
            column if column in UNCAST_COLUMNS else col(column).cast(data_type)
            for column, data_type in columns
        )
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    ).orderBy("query_id", "rank")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(3) == 1
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "certificate.*",
    )


def build_token_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences that :func:`pack_documents` lays out, including their token ids."""
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, SEQUENCE_TOKENS))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it for training."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the tree used to update it incrementally after edits."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counted = token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counted.selectExpr("doc_id", "tokens.count AS n_tokens", "tokens.tree")


def count_tokens_with_edits(docs: DataFrame, edits: Column) -> DataFrame:
    """Materialize each document's token count, then update it incrementally with ``edits``.

    Returns both counts, the edits, the number of re-encoded characters and a checksum of the edited text.
    """
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counted = token_counts.count_tokens(
        docs.select("doc_id", "text", edits.alias("edits")), tokenizer_path
    )
    materialized = materialize(counted, "token-trees").withColumn(
        "n_tokens", col("tokens.count")
    )
    return token_counts.apply_edits(materialized, tokenizer_path).selectExpr(
        *("doc_id", "n_tokens", "edits"),
        "tokens.count AS n_tokens_edited",
        "tokens.encoded_chars AS reencoded_chars",
        "crc32(text) AS edited_text_crc32",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, in which the largest id is the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of a quarter of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(assign_fold(4) != 2)
    )
    return toxicity.score_toxicity(docs, model, output="score").select(
        "doc_id",
        (assign_fold(4) == 2).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    extracted = extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled = mixing.sample_copy_counts(
        docs, compute_mix_rates(docs), key=mix_sampling_key()
    ).withColumn("size", mixing.word_count())
    return sampled.selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        "size * mix.copies AS taken",
        "mix.copies",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Repeat each document as many times as :func:`source_mix` samples it."""
    return mixing.mix_sources(docs, compute_mix_rates(docs), key=mix_sampling_key())


def mix_sampling_key() -> Column:
    """Return the sampling key: ``doc_id``, or a hash of the text if the id is null.

    Without the fallback, all null ids would share one random draw and their source would miss its target.
    """
    return coalesce("doc_id", xxhash64("text"))


def compute_mix_rates(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        docs,
        mixing.word_count(),
        SOURCE_WEIGHTS,
        MIX_BUDGET,
        MIX_MAX_RATE,
        key=mix_sampling_key(),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched item ids."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = decontamination.mark_contamination(*tables).select(
        "doc_id", "contamination.*"
    )
    item_ids = expr(
        "sort_array(array_distinct(CAST(matches.item_id AS array<string>)))"
    )
    return marked.withColumn("items", item_ids).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that have no n-gram overlap with the benchmark."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.drop_contaminated(*tables)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make its structure valid."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return structure_repair.explode_repaired_turns(
        structure_repair.repair_structure(turns)
    )


def build_repair_report(
    turns: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's structural errors, the edits that fix them, and a digest of the result."""
    return structure_repair.summarize_repairs(
        structure_repair.repair_structure(turns), expected
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in a Merkle tree grouped by language."""
    return manifest.build_manifest(read_corpus_table(spark, data_dir, "documents"))


def document_changes(
    spark: SparkSession, data_dir: str, *, manifest_dir: str, root: str
) -> DataFrame:
    """Classify documents as intact, changed, missing or added relative to the stored manifest with the given root."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return manifest.compare_with_manifest(docs, spark.read.parquet(manifest_dir), root)


def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Return each document's manifest entry, a digest of its proof, and whether ``copy`` verifies against that proof."""
    proof_digest = sha2(concat_ws("", "siblings"), 256).alias("proof_sha256")
    audit = manifest.verify_copy(docs, copy)
    return audit.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
