"""A five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and drop any others, regardless of name. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, nullif

from carbonloom.llm.language import UNDETERMINED, fit_text_model, identify_language
from carbonloom.llm.mixing import mix_sources, cyclic_weights
from carbonloom.llm.near_duplicates import drop_near_duplicates
from carbonloom.llm.packing import pack_documents, with_checksums
from carbonloom.llm.personal_data import redact_personal_data
from carbonloom.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from carbonloom.llm.tables import read_table
from carbonloom.runtime import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents in unknown languages and correct ``lang`` for the rest.

    Texts that are null or contain no letters are dropped. A null ``lang`` or ``source`` is ignored
    as a signal, and duplicate rows are either all kept or all dropped.
    """
    identified_df = identify_language(
        docs, fit_text_model(docs), declared="lang", host="source"
    )
    language = nullif(col("language"), lit(UNDETERMINED))
    return (
        identified_df.filter("kept")
        .withColumn("lang", language)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each cluster keeps a single row with the smallest id, even if that id is duplicated. Texts with
    no words and rows with a null id are also kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and secrets with placeholder tags, and recompute ``n_chars``.

    No rows are dropped. Text with no matches is unchanged, and null text gets a null ``n_chars``.
    """
    redacted_df = redact_personal_data(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their id.

    A null source forms its own group, null text counts as zero words, and each duplicate row counts
    as a separate document.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).select(*DOCUMENT_COLUMNS)


def pack_into_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks and pack them into windows of related texts.

    Null or empty text yields only the end token. Each duplicate gets its own ``occurrence``.
    """
    return with_checksums(pack_documents(docs, tokenizer_file()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
