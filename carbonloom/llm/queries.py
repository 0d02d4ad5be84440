"""Queries that run each operator with production parameters on full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carbonloom.llm.detectors import DETECTORS
from carbonloom.llm.expressions import word_count
from carbonloom.llm.language import (
    fit_text_model,
    fuse_evidence,
    with_language_likelihoods,
)
from carbonloom.llm.lm_scoring import score_corpus
from carbonloom.llm.markup import parse_html_pages
from carbonloom.llm.mixing import plan_mix, cyclic_weights
from carbonloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from carbonloom.llm.packing import pack_documents, with_checksums
from carbonloom.llm.personal_data import find_personal_data
from carbonloom.llm.quality_classifier import score_quality
from carbonloom.llm.quality_rules import BASE_RULES, COUNT_EXPRS, apply_rules
from carbonloom.llm.sharding import assign_shards, shard_expr
from carbonloom.llm.tables import read_table
from carbonloom.llm.vector_duplicates import find_vector_duplicates
from carbonloom.runtime import materialize

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it is kept."""
    return score_quality(_texts(spark, data_dir)).drop("text")


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    digests_df = _texts(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(digests_df, [1] * NUM_SHARDS).selectExpr(
        "*", f"{shard_expr('doc_id', [1] * (NUM_SHARDS + 1))} AS grown_shard"
    )


def rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    base_failed = " OR ".join(BASE_RULES.values())
    return apply_rules(_texts(spark, data_dir), counts=list(COUNT_EXPRS)).selectExpr(
        "doc_id", *COUNT_EXPRS, f"{base_failed} AS base_failed", "kept"
    )


def set_sketch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity over three-word shingles."""
    return find_near_duplicates(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    kinds = ", ".join(f"'{detector.kind}'" for detector in DETECTORS)

    def serialize_spans(spans: str) -> str:
        ranked = f"transform({spans}, one -> struct(array_position(array({kinds}), one.kind), one))"
        label = "concat_ws(':', ranked.one.kind, ranked.one.start, ranked.one.end)"
        return f"concat_ws(',', transform(sort_array({ranked}), ranked -> {label}))"

    count_exprs = (
        f"bigint(size(filter(spans, one -> one.certain AND one.kind = '{kind}'))) AS n_{kind}"
        for kind in (detector.kind for detector in DETECTORS if detector.certain)
    )
    return find_personal_data(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans('filter(spans, one -> one.certain)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def pivot_index_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and link count, at cosine similarity 0.9."""
    return find_vector_duplicates(read_table(spark, data_dir, "embeddings"))


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token windows and return each piece's position and checksum."""
    pieces = pack_documents(_texts(spark, data_dir), tokenizer_file())
    return with_checksums(pieces).drop("token_ids")


def systematic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.selectExpr("doc_id", "source", f"{word_count('text')} AS size")
    )
    return plan_mix(sizes_df, cyclic_weights(SOURCE_WEIGHTS), size="size").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def language_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every web page and document; rows have a ``page_id`` or ``doc_id``.

    The text model is trained on the labelled documents. Pages add evidence from markup and URL.
    Documents have neither, so their source is used as the host.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = parse_html_pages(read_table(spark, data_dir, "pages")).drop("url", "html")
    texts_df = docs.selectExpr("doc_id", "text", "source AS host")
    model = fit_text_model(docs)
    scored_df = with_language_likelihoods(
        texts_df.unionByName(pages, allowMissingColumns=True), model
    )
    evidence_df = scored_df.select(
        "doc_id", "page_id", "host", "declared", "likelihoods"
    )
    return fuse_evidence(materialize(evidence_df), model.languages)


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    held_out = "crc32(string(doc_id)) % 10 <=> 0 AS held_out"
    return score_corpus(
        _texts(spark, data_dir).selectExpr("*", held_out), "NOT held_out"
    )
