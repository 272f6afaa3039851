"""Queries that run each operator with its production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.llm.corpus import read_documents, read_embeddings
from playshelf.llm.embedding_dedup import find_embedding_near_duplicates
from playshelf.llm.language import fit_language_model, identify_languages
from playshelf.llm.licenses import scan_licenses
from playshelf.llm.minhash import MinHashSettings, find_near_duplicates
from playshelf.llm.mixing import plan_mix
from playshelf.llm.packing import chunk_documents, pack_chunks
from playshelf.llm.pii import find_pii
from playshelf.llm.pii_kinds import BASE_RECOGNIZERS, EXTRA_RECOGNIZERS
from playshelf.llm.search import PivotIndex
from playshelf.llm.substrings import remove_duplicate_passages
from playshelf.llm.tokens import Vocabulary, count_tokens
from playshelf.llm.vectors import is_finite

# Training mix: weights cycled over the sources, budget relative to corpus size, and maximum epochs per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Training sequence length and end-of-document token id.
SEQUENCE_TOKENS, END_ID = 1024, 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), Vocabulary.load(tokenizer_file)
    )
    return counts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_whole_tokens",
    )


def document_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHashSettings(threshold)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, address, card and phone counts, a digest of those spans, and all PII spans."""
    kind_names = F.lit([kind.name for kind in (*BASE_RECOGNIZERS, *EXTRA_RECOGNIZERS)])

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return F.struct(
                F.array_position(kind_names, span["kind"]).alias("kind"),
                span["start"].alias("start"),
                label,
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind.name)).cast("bigint").alias(f"n_{kind.name}")
            for kind in BASE_RECOGNIZERS
        ),
        F.sha2(
            format_spans(filter_spans(*(kind.name for kind in BASE_RECOGNIZERS))), 256
        ).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license (null if none is detected) and all detected licenses."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    license_names = F.array_join("licenses.license", ",").alias("licenses")
    return scanned.select(
        "doc_id", "license", "license_family", "license_dice", license_names
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top `k` inner products for ids divisible by `query_step`, with vectors quantized to steps of 1/256."""
    quantized = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    ).alias("vector")
    vectors = (
        read_embeddings(spark, data_dir)
        .where(is_finite("embedding"))
        .select("vec_id", quantized)
    )
    queries = vectors.where(F.col("vec_id") % query_step == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors).search(queries, k)


def vector_near_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Return each vector's count of same-label near duplicates, its cluster, and whether to keep it."""
    return find_embedding_near_duplicates(read_embeddings(spark, data_dir), min_cosine)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the remaining words."""
    deduplicated = remove_duplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), window
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s++|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = plan_mix(read_documents(spark, data_dir), MIX_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)
    shards = F.array_join(F.col("shards").cast("array<string>"), ",").alias("shards")
    return mix.report().select(
        "doc_id", "size", "source_size", "target", "taken", shards
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_file)


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Chunk and pack `docs`, replacing token ids with a checksum to avoid shuffling the tokens."""
    chunks = chunk_documents(
        docs, Vocabulary.load(tokenizer_file), SEQUENCE_TOKENS, END_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
