"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source directory. Every stage
except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import queries
from riskframe.llm.language_id import fit_language_model, filter_by_language_score
from riskframe.llm.quality import drop_low_quality
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.llm.substring_dedup import remove_duplicate_spans
from riskframe.sources.scratch import Scratch, store
from riskframe.sources.tables import TableFolder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that match no known language.

    Texts that are null, empty or have no letters are dropped. If no document is labelled, the result
    is empty. Missing labels are filled with the predicted language.
    """
    identified = filter_by_language_score(
        docs.select(DOCUMENT_COLUMNS), fit_language_model(docs)
    )
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive texts and outliers per language and source; a null source is its own group."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, also removing duplicate rows."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS),
        shingle_words=queries.SHINGLE_WORDS,
        radius=queries.MAX_BIT_DISTANCE,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicate span and drop documents whose words are all removed.

    Documents without duplicate spans, including null and empty ones, are returned unchanged.
    """
    deduped = remove_duplicate_spans(
        docs.select(DOCUMENT_COLUMNS), queries.REPEAT_WORDS
    )
    updates = {
        "text": F.expr("if(n_removed > 0, kept_text, text)"),
        "n_chars": F.expr("if(n_removed > 0, length(kept_text), n_chars)"),
    }
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .withColumns(updates)
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into training sequences, returning one row per segment with its token ids."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Columns outside ``DOCUMENT_COLUMNS`` are ignored. Empty input produces an empty result.
    """
    docs = TableFolder(spark, sf_dir).read("documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
