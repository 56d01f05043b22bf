"""Ready-made jobs that apply each operator to a whole table. Each takes `(spark, data_dir)` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import (
    bpe,
    extraction,
    language_model,
    near_duplicates,
    packing,
    quality,
    sharding,
    top_k,
    toxicity,
)
from airtally.llm.labelled import assign_fold
from airtally.storage.scratch import new_scratch_path, materialize_with_cleanup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document to a size-balanced shard. `slot` is its zero-based position within that shard."""
    documents = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    records = materialize_with_cleanup(
        sharding.to_shard_records(documents).select(
            "doc_id", "size", "text_hash", checksum
        )
    )
    store = sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    store.save(sharding.plan_slots(records, num_shards))
    slot_map = store.load()
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether deduplication keeps the document."""
    return near_duplicates.find_near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds. The other is `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    model, scores = language_model.train_and_score(documents, ~held_out)
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(tokenizer_path)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extraction.with_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, capacity: int = packing.BIN_CAPACITY
) -> DataFrame:
    """Return each document piece's placement in sequences of `capacity` words. Near-duplicates never share a sequence."""
    return packing.pack_items(
        packing.to_near_duplicate_items(read_table(spark, data_dir, "documents")),
        capacity,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five label folds. The other is `held_out`."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    scored = toxicity.with_toxicity(
        documents, toxicity.train(documents, labels.filter(~held_out))
    )
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top `k` neighbors by quantized inner product for each embedding whose id is divisible by `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its quality probability, and whether it passes the quality filter."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = quality.with_quality(documents, quality.train(documents, labels))
    return scored.select(
        "doc_id", *quality.STATISTIC_COLUMNS, "base_failed", "kept", "quality"
    )
