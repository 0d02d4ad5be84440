"""Tests for JSON parsing. The malformed documents are synthetic test data."""

import json
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from carbonloom.functions.json_text import append_json_field
from carbonloom.operators.documents import explode_documents
from carbonloom.plans.feeds import ESTIMATES, FACTORS, parse_documents
from carbonloom.plans.silver import map_regions_to_countries
from tests.builders import bronze, estimate, make_df, collect_sorted_rows


def read(spark, documents, *columns, feed=FACTORS):
    rows = collect_sorted_rows(
        parse_documents(bronze(spark, documents), feed), "bronze_id", *columns
    )
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def test_document_must_be_a_single_complete_json_object(spark):
    malformed = [
        "",
        "null",
        '"later"',
        "[]",
        '[{"id": "a"}]',
        '{"id": "a"',
        '{"id": "a"} trailing',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"},{}]}',
        '{"id": "a"},{"_end_of_document": true}]}',
        '{"id": "a"}],"_items":[{"id": "b"}',
        '{"id": "a", 1.5: 2}',
        '{"id": "a", "factor": 01.5}',
        '{"id": "a", "factor": 1.}',
        "{'id': 'a'}",
        '{"id": "a", "factor": NaN}',
        '{"id": "a",}',
        '{"id": "a\\q, "year": 1}',
    ]
    results = read(spark, malformed, "status", "factor_id", "year")
    assert set(results) == {("malformed_json", None, None)}
    well_formed = [' \n{"id": ""}\n', "{}", '{"ID": "a"}', '{"id": null}']
    assert read(spark, well_formed, "status") == [
        "valid",
        "null_id",
        "null_id",
        "null_id",
    ]


def test_fuzzed_document_validation_matches_strict_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(7)
    valid_json = json.dumps({**estimate("f1", 1.5), "notes": [True, None, 'a"b']})
    fuzzed = []
    for _ in range(5000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text))
            replacement = rng.choice(["", *'{}[]",:\\ 0e\n'])
            text = text[:offset] + replacement + text[offset + rng.randint(0, 3) :]
        fuzzed.append(text)
    results = read(spark, fuzzed, "status <> 'malformed_json'", feed=ESTIMATES)
    assert [
        text
        for text, well_formed in zip(fuzzed, results)
        if well_formed != is_json_object(text)
    ] == []


def test_year_accepts_only_integer_literals(spark):
    valid = {
        "2021": 2021,
        '" 2021 "': 2021,
        "-5": -5,
        "2147483647": 2147483647,
        "null": None,
    }
    invalid = [
        "2021.0",
        "2.021e3",
        '"20x3"',
        '""',
        "true",
        "2147483648",
        '"2021\\n"',
        "[2021]",
    ]
    documents = [f'{{"id": "a", "year": {text}}}' for text in [*valid, *invalid]]
    expected = [(year, []) for year in valid.values()] + [(None, ["year"])] * len(
        invalid
    )
    assert read(spark, documents, "year", "bad_fields") == expected


def test_amounts_are_parsed_as_decimals_or_rejected(spark):
    valid = {
        "2.5e-18": "3e-18",
        "-2.5e-18": "-3e-18",
        '" 1.5 "': "1.5",
        "0.123456789012345678": "0.123456789012345678",
        "0.10000000000000000555": "0.100000000000000006",
        "2.82879384806159e17": "282879384806159000",
        "999999999999999999.999999999999999999": "999999999999999999.999999999999999999",
        '"1e-999999999"': "0",
        '"0e99"': "0",
    }
    invalid = [
        "1e18",
        "-3e+18",
        '"0,42"',
        '"NaN"',
        '""',
        '"1d"',
        '{"value": 1}',
        '"1e999999999"',
    ]
    documents = [f'{{"id": "a", "factor": {text}}}' for text in [*valid, *invalid]]
    expected = [(Decimal(text), "valid") for text in valid.values()]
    expected += [(None, "bad_cast")] * len(invalid)
    assert read(spark, documents, "factor", "status") == expected


def test_random_amounts_preserve_decimal_precision(spark):
    rng = random.Random(3)
    literals = []
    for _ in range(5000):
        digits = str(rng.randrange(1, 10 ** rng.randint(1, 30)))
        literals.append(f"{digits}e{rng.randint(-20, 17) - len(digits) + 1}")
        literals.append(f"{digits[0]}.{digits}e{rng.randint(-20, 17)}")
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [context.quantize(Decimal(text), Decimal("1e-18")) for text in literals]
    assert (
        read(spark, [f'{{"factor":{text}}}' for text in literals], "factor") == expected
    )


@pytest.mark.parametrize(
    "feed, document, name, amount",
    [
        (FACTORS, r'{"id": %s, "name": %s, "f\u0061ctor": %s}', "name", "factor"),
        (
            ESTIMATES,
            r'{"emission_factor": {"id": %s, "name": %s}, "co2\u0065": %s}',
            "emission_factor_name",
            "co2e",
        ),
    ],
)
def test_numbers_preserve_precision_for_any_key_or_length(
    spark, feed, document, name, amount
):
    values = [
        (
            "12345678901234567890.5",
            '{"factor":0.12345678901234567}',
            "999999999999999999.5",
        ),
        ("12345678901234567891.5", '[1.50,"2.5",1e400]', "0.123456789012345678"),
        ("1e2", "0.10", "1.5"),
    ]
    actual = read(
        spark, [document % row for row in values], "factor_id", name, amount, feed=feed
    )
    assert actual == [(id, label, Decimal(number)) for id, label, number in values]

    valid_json = document % values[0]
    with_sentinel = [
        f'{valid_json[:-1]},"_end_of_document":"x"}}',
        f'{valid_json},{{"_end_of_document":true}}]}}',
    ]
    assert read(spark, with_sentinel, "status", feed=feed) == [
        "valid",
        "malformed_json",
    ]


def test_large_document_does_not_cause_stack_overflow(spark):
    document = {
        "notes": ['a"b', 1, 2.5] * 50_000,
        "text": "\\" * 200_000,
        "id": "a",
        "factor": 0.5,
    }
    assert read(spark, [document], "status", "factor") == [("valid", Decimal("0.5"))]


def test_text_is_unescaped_and_otherwise_unchanged(spark):
    documents = [
        r'{"id": " Kühl\/ung "}',
        '{"id": 7}',
        '{"id": [1]}',
        '{"id": 1, "id": 2}',
    ]
    assert read(spark, documents, "factor_id") == [" Kühl/ung ", "7", "[1]", "2"]


def test_non_object_parent_nulls_only_its_nested_fields(spark):
    documents = [
        {**estimate("f1", 5), "activity_data": parent}
        for parent in (None, 3, "", [{"activity_value": 1}], '{"activity_value": 1}')
    ]
    actual = read(
        spark,
        documents,
        "status",
        "factor_id",
        "co2e",
        "activity_value",
        feed=ESTIMATES,
    )
    assert set(actual) == {("valid", "f1", 5, None)}


def test_bad_fields_are_listed_even_without_an_id(spark):
    document = estimate(None, "n/a", year="soon", value="1,5")
    assert read(spark, [document], "status", "bad_fields", feed=ESTIMATES) == [
        ("null_id", ["activity_value", "co2e", "year"])
    ]


def test_explode_documents_preserves_json_elements(spark):
    elements = """[
        {"id": "a", "year": 2021.0, "factor": 0.12345678901234567891, "unknown": null},
        {"uncertainty": 0.12345678901234567891, "gases": {"co2": 123456789012345678.25}},
        {"ch4": 1e400, "f\\u0061ctor": -0.0, "note": "not 1.5, a \\"2.50\\"]"}, 1.10, [2E-5 ],
        {}, null, "later", "{\\"id\\": \\"b\\"}", 7, [1, "x"], true
    ]"""
    bodies = [
        f'{{"results": {elements}}}',
        "{}",
        '{"results": null}',
        '{"results": {"id": 1}}',
    ]
    calls = make_df(spark, "body string", [(body,) for body in bodies])
    documents = explode_documents(calls, "body", "results")
    tagged_json = append_json_field("raw_data", "_sector", """'A "quoted" sector'""")

    def parse_lossless(text):
        return json.loads(text, parse_float=lambda digits: ("fraction", digits))

    expected = parse_lossless(elements)
    rows = collect_sorted_rows(documents, "pos", "raw_data", tagged_json)
    assert [parse_lossless(raw_json) for _, raw_json, _ in rows] == expected
    assert [parse_lossless(text) for _, _, text in rows] == [
        (
            {**element, "_sector": 'A "quoted" sector'}
            if isinstance(element, dict)
            else element
        )
        for element in expected
    ]


def test_regions_map_to_countries_by_prefix_before_first_hyphen(spark, countries):
    expected = {
        "ca": "Canada",
        "US-CA": "United States",
        "DE-BY-X": "Germany",
        "NA": "Namibia",
    }
    expected |= dict.fromkeys(["GLOBAL", "US_CA", " US", "-US", "ZZ-01", ""], "Unknown")
    codes = make_df(spark, "region_code string", [(code,) for code in expected])
    assert (
        dict(collect_sorted_rows(map_regions_to_countries(codes, countries)))
        == expected
    )


def test_distinguishes_numeric_literals_from_numbers_inside_strings(spark):
    rng = random.Random(11)
    fragments = [*'a":,[]} \\\n', '": ', "1.50", "-2e3", "0.10,"]
    documents, expected = [], []
    for _ in range(5000):
        key, name = (
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2)
        )
        whitespace = rng.choice(["", " ", "  ", "\n\t"])
        number = rng.choice(["1.50", "-0.10", "20E+1"])
        template, compact_template = rng.choice(
            [("%s", "%s"), (f"[{whitespace}%s]", "[%s]"), ("[1, %s]", "[1,%s]")]
        )
        unit_json = f"{{{json.dumps(key)}:{whitespace}{template % number}{whitespace}}}"
        documents.append(
            f'{{"name": {json.dumps(name)}, "unit": {unit_json}, "id":{whitespace}{number}}}'
        )
        expected.append(
            (name, f"{{{json.dumps(key)}:{compact_template % number}}}", number)
        )
    assert read(spark, documents, "name", "unit", "factor_id") == expected
