"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly ble",
    "de": "en sch ch ein ung ver ge be tz pf keit lich ä ö ü ß",
    "fr": "é è eau oi que tre ment aux ier elle ou ai eux ç ê vi",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "a a a a",
    "no\u00a0break and\u2003wide\x85spaces \x1c stay inside words",
    "É é 😀 😀 😀 😀 \x00 İ ß",
    "line\nline\n\n \n \nline\r\nline",
    "x" * 5000,
]

# Column names that collide with those the operators use, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "block",
        "count",
        "turn",
        "salt",
        "rate",
        "own",
        "claim",
        "digest",
        "candidates",
    ),
    *(
        "fingerprint",
        "component",
        "symbols",
        "rare",
        "row_id",
        "word_list",
        "key_hash",
        "value",
    ),
    *(
        "shard",
        "slot",
        "SIZE",
        "target",
        "copies",
        "kept",
        "score",
        "spans",
        "n_words",
        "language",
    ),
    *("_rank", "_block", "a.b", "with space"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random words built from the language's syllables."""
    syllables = SYLLABLES[language].split()
    sentences = []
    while num_words > 0:
        count = min(num_words, rng.randint(6, 16))
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= count
    return " ".join(sentences)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_preserved(df: DataFrame, *replaced: str) -> None:
    """Assert that all clashing columns are unchanged, except those listed in ``replaced``."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    row = df.first().asDict()
    assert all(
        row[name] == "mine" for name in CLASHING_COLUMNS if name.lower() not in replaced
    )
    output_cols = [
        name for name in df.columns if name not in CLASHING_COLUMNS or name in replaced
    ]
    assert df.select("turn", "salt", "rate", *output_cols).first()[:3] == ("mine",) * 3


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {id: id for id in ids}
    for src, dst in edges:
        low, high = sorted((component[src], component[dst]))
        if low != high:
            component = {
                id: low if root == high else root for id, root in component.items()
            }
    return component


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
