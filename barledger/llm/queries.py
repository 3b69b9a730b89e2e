"""Queries taking ``(spark, data_dir)`` that run the corpus operators with production settings.

``data_dir`` contains the Parquet tables ``documents``, ``embeddings``, ``pages`` and ``benchmark``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, crc32, expr, inline, lit, struct

from barledger.llm.decontamination import find_leaks
from barledger.llm.embedding_dedup import group_similar_vectors
from barledger.llm.jaccard_join import group_similar_texts
from barledger.llm.language_id import identify_languages, train_language_model
from barledger.llm.line_dedup import remove_boilerplate_lines
from barledger.llm.packing import split_into_pieces, pack_pieces
from barledger.llm.token_files import read_token_files, write_token_files
from barledger.llm.tokens import ID_TYPE, with_token_ids
from barledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from barledger.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.9, and flag one per group to keep."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return compute_packing_layout(read_table(spark, data_dir, "documents"), tokenizer)


def compute_packing_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    encoded = with_token_ids(
        docs.select("doc_id", "text"), tokenizer or default_tokenizer()
    )
    pieces = split_into_pieces(encoded.drop("text"))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", checksum))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting matched items and positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def evaluate_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    rows = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("host", "path", "verdict")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return offsets and checksums."""
    path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer or default_tokenizer())
    return read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_similar_texts(read_table(spark, data_dir, "documents"))


def remove_document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs, host_column="source")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", expr("crc32(string(doc_id)) % 4 <=> 2"))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")
