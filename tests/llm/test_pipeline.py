"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import random

import corpus_pipeline
from carbonloom.llm.tables import SCHEMAS
from carbonloom.runtime import materialize
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import generate_text, with_clashing_columns


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [(generate_text(rng, 120, code), code) for code in ["en", "de", "fr"] * 20]
    stage_cases = {
        100: (None, None),
        101: ("12345 67890", "en"),
        102: (generate_text(rng, 80, "de"), "fr"),
        103: (generate_text(rng, 30_000), None),
        104: (clean[0][0].upper(), "en"),
        105: (f"{clean[1][0]} ein", "de"),
        106: (f"{generate_text(rng, 60)} someone@example.org", "en"),
    }
    texts = [
        *enumerate(clean),
        (0, clean[0]),
        *stage_cases.items(),
        (None, (generate_text(rng, 50), "en")),
    ]
    sources = ["a", "b", "c", None]
    rows = [
        (id, text, lang, sources[(id or 0) % 4], None) for id, (text, lang) in texts
    ]
    docs = make_df(spark, SCHEMAS["documents"], rows)

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, with_clashing_columns(docs), str(tmp_path))
        )
        assert name == "packing" or results[name].dtypes == docs.dtypes
        docs = results[name]

    languages = dict(collect_sorted_rows(results["language_id"], "doc_id", "lang"))
    assert set(languages) == {*range(60), *range(102, 107), None}
    assert (languages[102], languages[103]) == ("de", "en")
    deduplicated = collect_sorted_rows(results["near_dedup"], "doc_id", "text")
    assert [id for id, _ in deduplicated] == [*range(60), 102, 103, 106, None]
    assert collect_sorted_rows(results["pii"], "doc_id", "text", "n_chars") == [
        (id, redacted := text.replace("someone@example.org", "[EMAIL]"), len(redacted))
        for id, text in deduplicated
    ]
    mixed = collect_sorted_rows(results["mixing"], "doc_id")
    assert mixed.count((4,)) == 3 and len(set(mixed)) < len(deduplicated)
    assert (
        collect_sorted_rows(results["packing"].filter("start = 0"), "doc_id") == mixed
    )


def test_empty_corpus_produces_no_windows(spark, tmp_path):
    make_df(spark, SCHEMAS["documents"], []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
