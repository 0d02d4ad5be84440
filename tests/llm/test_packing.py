"""Tests that sequence packing round-trips the tokenizer's output exactly."""

import pickle
import random
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from carbonloom.llm.packing import PackingConfig, assemble_windows, pack_documents
from carbonloom.llm.queries import retrieval_packing, tokenizer_file
from carbonloom.llm.tasks import PickleByValue
from carbonloom.llm.tokens import Tokenizer
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def window_sizes(chunks_df):
    """Return the token count of each window, asserting that its chunks are contiguous."""
    sizes = defaultdict(int)
    for window, offset, length in collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[window] and length > 0
        sizes[window] += length
    return list(sizes.values())


@pytest.mark.parametrize("rare", ["", "\ufdd1"])
def test_token_ids_match_tokenizers_library(plain_ids, rare):
    rng = random.Random(1)
    parts = [*"ab1.,'é😀語 \n\t\x85\u00a0\u2003\x1c", "'s", "'ll", "  ", " the"]
    parts += ["<|endoftext|>", rare]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer(tokenizer_file())
    for batch in (texts[:1000], texts, texts[-5:], [""]):
        encoded = tokenizer.encode(pa.array(batch)).to_pylist()
        actual = [np.frombuffer(ids, np.uint16).tolist() for ids in encoded]
        assert actual == [plain_ids(text) for text in batch]


def test_broadcast_tokenizer_works_without_carbonloom_installed(tmp_path):
    script = "import pickle, sys, pyarrow as a; pickle.load(sys.stdin.buffer).encode(a.array('b'))"
    payload = pickle.dumps(PickleByValue(Tokenizer(tokenizer_file())))
    subprocess.run(
        [sys.executable, "-E", "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_every_token_appears_in_exactly_one_chunk(spark, plain_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *[generate_text(rng, 30)] * 100,
    ]
    texts += [generate_text(rng, rng.randrange(200), "fr") for _ in range(200)]
    config = PackingConfig(window=256, shard_bytes=100_000)
    chunks_df = pack_documents(
        documents(spark, texts), tokenizer_file(), config
    ).cache()
    restored = defaultdict(list)
    for id, start, token_ids in collect_sorted_rows(
        chunks_df, "doc_id", "start", "token_ids"
    ):
        assert start == len(restored[id])
        restored[id] += np.frombuffer(token_ids, "<u4").tolist()
    assert list(restored.values()) == [[*plain_ids(text), 1] for text in texts]
    sizes = window_sizes(chunks_df)
    assert max(sizes) == 256 and sum(size < 256 for size in sizes) <= 5

    windows = collect_sorted_rows(
        assemble_windows(chunks_df, 256), "sequence_id", "length", "token_ids"
    )
    expected = b"".join(
        row[2]
        for row in collect_sorted_rows(chunks_df, "sequence_id", "offset", "token_ids")
    )
    assert b"".join(ids[: 4 * length] for _, length, ids in windows) == expected
    assert all(
        len(ids) == 4 * (n if n.bit_count() == 1 else 256) for _, n, ids in windows
    )
    duplicate_shards_df = chunks_df.filter("doc_id BETWEEN 11 AND 110").selectExpr(
        "shiftright(sequence_id, 32)"
    )
    assert duplicate_shards_df.distinct().count() > 1
    chunks_df.unpersist()


def test_query_has_correct_checksums_and_minimal_padding(spark, data_dir, plain_ids):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    ids = {
        id: np.array([*plain_ids(t), 1], "<u4")
        for id, t in zip(table["doc_id"], table["text"])
    }
    chunks_df = retrieval_packing(spark, data_dir)
    for id, start, length, checksum, doc_tokens, *_ in collect_sorted_rows(chunks_df):
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[id][start : start + length]),
            len(ids[id]),
        )
    sizes = window_sizes(chunks_df)
    assert sum(sizes) == sum(map(len, ids.values())) > 0.99 * 2048 * len(sizes)


def test_adjacent_documents_in_a_window_share_a_topic(spark):
    rng = random.Random(3)
    topics = [[f"topic{topic}word{n}" for n in range(12)] for topic in range(20)]
    texts = [
        f"{generate_text(rng, 20)} {' '.join(rng.choices(topics[n % 20], k=8))}"
        for n in range(400)
    ]
    docs = documents(spark, texts)
    config = PackingConfig(window=400)
    chunks_df = pack_documents(docs, tokenizer_file(), config)
    order = collect_sorted_rows(chunks_df, "sequence_id", "offset", "doc_id")
    same_topic = [
        a[2] % 20 == b[2] % 20 for a, b in zip(order, order[1:]) if a[0] == b[0]
    ]
    assert np.mean(same_topic) > 0.8
    repacked_df = pack_documents(docs.repartition(5), tokenizer_file(), config)
    assert collect_sorted_rows(repacked_df, "sequence_id", "offset", "doc_id") == order


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a d e"),
        (2, "a d e"),
        (None, None),
        (None, None),
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    chunks_df = pack_documents(
        with_clashing_columns(docs), tokenizer_file(), PackingConfig(window=9)
    )
    actual = collect_sorted_rows(chunks_df, "sequence_id", "doc_id", "occurrence")
    assert [row[:2] for row in actual] == [
        (window, id) for window in (0, 1) for id in (1, 2, None)
    ]
    assert len({occurrence for *_, occurrence in actual}) == 6
    assert pack_documents(docs.limit(0), tokenizer_file()).isEmpty()
    assert window_sizes(
        pack_documents(docs.filter("text IS NULL"), tokenizer_file())
    ) == [2]
