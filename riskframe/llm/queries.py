"""Corpus jobs, each applying one operator to a whole table with production settings.

Each job takes a Spark session and the folder containing the ``documents``, ``embeddings`` and ``pages``
tables. Jobs that tokenise also take the vocabulary folder, which defaults to ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import byte_bpe
from riskframe.llm.capture_index import build_capture_index
from riskframe.llm.embedding_dedup import find_near_duplicate_vectors
from riskframe.llm.language_id import fit_language_model
from riskframe.llm.packing import pack_by_retrieval
from riskframe.llm.quality import evaluate_quality
from riskframe.llm.simhash import find_near_duplicate_groups
from riskframe.llm.substring_dedup import remove_duplicate_spans
from riskframe.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from riskframe.llm.warc import read_archives, write_archives
from riskframe.runtime import new_scratch_folder, create_small_table
from riskframe.sources.tables import TableFolder

MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_WORDS = 35
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Action, host and path of each URL rule.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return TableFolder(spark, source).read("documents")


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings by cosine similarity within each label, and keep one per group."""
    return find_near_duplicate_vectors(
        TableFolder(spark, source).read("embeddings"), MIN_COSINE, within="label"
    )


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, source),
        shingle_words=SHINGLE_WORDS,
        radius=MAX_BIT_DISTANCE,
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into training sequences, returning each segment with its ``ids`` and their checksum."""
    segments = pack_by_retrieval(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document segment after packing related documents into sequences."""
    return pack_documents(_read_documents(spark, source), tokenizers).drop("ids")


def archive_pages(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in a new folder, read them back, and index their captures."""
    manifest = write_archives(
        TableFolder(spark, source).read("pages"),
        destination or new_scratch_folder(spark),
    )
    return build_capture_index(read_archives(manifest)).select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
    )


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, and predict every document's language."""
    docs = _read_documents(spark, source)
    predictions = fit_language_model(docs.filter(~_is_holdout())).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return evaluate_url_rules(
        TableFolder(spark, source).read("pages"),
        create_small_table(spark, URL_RULES, RULE_SCHEMA),
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS, tokenizers))
    summary = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256),
    }
    decoded = byte_bpe.decode(
        byte_bpe.encode(_read_documents(spark, source), ranks).withColumns(summary),
        ranks,
    )
    return decoded.select(
        "doc_id", *summary, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate spans, returning each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_duplicate_spans(
        _read_documents(spark, source).select("doc_id", "text"), REPEAT_WORDS
    )
    normalised_text = F.trim(
        F.regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Keep or reject each document using fixed base rules and the thresholds for its language and source."""
    return evaluate_quality(_read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_signals").alias("failed_signals"),
    )
