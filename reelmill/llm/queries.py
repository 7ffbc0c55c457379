"""Queries that run this package's operators on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reelmill.llm.chat import render_perspectives
from reelmill.llm.decontamination import measure_contamination, get_or_build_index
from reelmill.llm.impact_search import (
    build_impact_index,
    quantize_embeddings,
    find_top_k_neighbours,
)
from reelmill.llm.language import fit_language_model
from reelmill.llm.main_text import fit_block_classifier, main_text
from reelmill.llm.near_duplicates import group_near_duplicates
from reelmill.llm.packing import pack_documents
from reelmill.llm.repeated_passages import remove_repeated_passages
from reelmill.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from reelmill.llm.tokens import Tokenizer
from reelmill.operators.staging import repartition_across_cores, written
from reelmill.sources.tables import read_table


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages = repartition_across_cores(read_table(spark, data_dir, "pages"))
    texts = pages.select(
        "page_id", "url", main_text("html", fit_block_classifier()).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = written(quantize_embeddings(read_table(spark, data_dir, "embeddings")))
    return find_top_k_neighbours(
        build_impact_index(vectors), vectors.where(col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    prediction = fit_language_model(documents.where(~is_held_out())).identify("text")
    return repartition_across_cores(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report how much of each document is repeated."""

    def count_chars(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        )

    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        (size("repeated") > 0).alias("has_repeat"),
        count_chars("repeated").alias("n_repeated_chars"),
        count_chars("removed").alias("n_removed_chars"),
        "repeated",
        "removed",
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    index = get_or_build_index(_read_documents(spark, data_dir))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document id in its near-duplicate group."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        _read_documents(spark, data_dir),
        training_tokenizer(),
        capacity=4096,
        keep=crc32,
    )
    return chunks.withColumnRenamed("ids", "ids_crc32")


def training_tokenizer() -> Tokenizer:
    """Load the tokenizer used for sequence packing."""
    return Tokenizer.from_file("word_bpe_49k.json", end_id=2, by_words=True)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, data_dir, "documents"))
