"""Tests for column expressions on typical values and edge cases."""

import random
import re
import unicodedata
from collections import Counter
from datetime import date
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from rollbook import Settings
from rollbook.audits.slugs import name_slugs
from rollbook.functions.contacts import decrypt, encrypt, decrypt_or_original
from rollbook.functions.dates import to_local_date, legacy_day, legacy_time, stored_time
from rollbook.functions.json import display_json, is_object, parse_list, parse_object
from rollbook.functions.nested import distinct_joined, overlay_maps
from rollbook.functions.percent import (
    fraction_percent,
    rounded_progress,
    truncated_progress,
)
from rollbook.functions.text import abbreviate, escape_brackets, file_name, slug
from tests.support import assert_same_rows, at, read_rows, records, collect_tuples


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on each input, given as a single value or a tuple of arguments."""

    def evaluate_expression(expression, values, types=("string",)):
        rows = [
            (index, *(value if isinstance(value, tuple) else (value,)))
            for index, value in enumerate(values)
        ]
        df = spark.createDataFrame(
            rows,
            ", ".join(
                ["place int", *(f"v{n} {dtype}" for n, dtype in enumerate(types))]
            ),
        )
        result_df = df.withColumn("result", expression(*map(F.col, df.columns[1:])))
        return [row["result"] for row in records(result_df, "place")]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases, types=("string",)):
        assert (
            dict(zip(cases, evaluate(expression, cases, types), strict=True)) == cases
        )

    return assert_cases


def test_parses_legacy_timestamps_and_dates(check):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "soon",
            "2024-02-30",
            "2024-3-5",
            "2024-03-05\n",
            "2024-03-05 14:07:09",
        ]
    )
    timestamp_cases = {
        "2024-03-05 14:07:09:382+0000": at("2024-03-05 14:07:09.382"),
        "2024-03-05 14:07:09:382+0530": at("2024-03-05 08:37:09.382"),
        "2024-02-30 14:07:09:382+0000": None,
    }
    check(legacy_time, invalid_cases | timestamp_cases | {"2024-03-05": None})
    check(legacy_day, invalid_cases | {"2024-03-05": date(2024, 3, 5)})


def test_timestamp_takes_precedence_over_legacy_string(check):
    ts = at("2024-05-01")
    legacy = "2019-11-15 05:41:50:000+0000"
    cases = {
        (ts, legacy): ts,
        (ts, None): ts,
        (None, legacy): at("2019-11-15 05:41:50"),
        (None, ""): None,
    }
    check(stored_time, cases, ("timestamp", "string"))


def test_local_date_rolls_over_at_local_midnight(check):
    cases = {
        at("2024-06-30 18:29:59"): date(2024, 6, 30),
        at("2024-06-30 18:30"): date(2024, 7, 1),
    }
    check(lambda ts: to_local_date("+05:30", ts), cases, ("timestamp",))


# Synthetic JSON inputs that are intentionally malformed or of the wrong type.
MALFORMED_JSON = [
    *(
        None,
        "",
        "null",
        "7",
        '"a"',
        "{'a':'x'}",
        '{"a":"x",}',
        '{"n":NaN}',
        '{"n":tru,"a":"x"}',
    ),
    *('{"a":"x","n":1', '{"a":"x","l":[{"k"', '[{"a":"x"},{"a":'),
    *('{"a":"x"} junk', '{"a":"x"}}', '[{"a":"x"}]]'),
]


def test_parse_object_accepts_only_well_formed_json_objects(check):
    valid_cases = {
        ' {"a":"x","n":1} ': {"a": "x", "n": 1.0},
        '{"n":"five","a":"x"}': {"a": "x", "n": None},
        '{"n":[1,{"a":"y"}],"a":"x"}': {"a": "x", "n": None},
        "{}": {"a": None, "n": None},
    }
    invalid_inputs = [*MALFORMED_JSON, '[{"a":"x"}]']
    check(
        lambda text: parse_object(text, "a string, n double"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    check(
        is_object,
        dict.fromkeys(valid_cases, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_parse_list_accepts_only_well_formed_json_arrays(check):
    valid_cases = {"[]": [], '[{"a":"x"},null]': [{"a": "x"}, None]}
    check(
        lambda text: parse_list(text, "struct<a: string>"),
        valid_cases | dict.fromkeys([*MALFORMED_JSON, '{"a":"x"}']),
    )


def test_display_json_drops_escapes_and_double_quotes(evaluate):
    options = [[{"1": '{"text":"Äpfel\\n"}'}, {"2": "a\nb"}], [], None]
    assert evaluate(display_json, options, ("array<map<string, string>>",)) == [
        "[{'1':'{'text':'Äpfel'}'},{'2':'ab'}]",
        "[]",
        "[]",
    ]


def test_fraction_percent_rounds_up_and_preserves_whole_percentages(check):
    invalid_cases = dict.fromkeys(
        [None, "", "4", "4/0", "x/5", "1/2/3", "NaN/5", "Infinity/5"], ""
    )
    check(
        fraction_percent,
        invalid_cases
        | {"2/3": "67%", "4.0/5.0": "80%", "0.07/1": "7%", "0/5": "0%", "6/5": "120%"},
    )


def test_progress_rounding(check):
    common_cases = {(0, 0): 100, (9, 8): 100, (29, 100): 29, (None, 8): None}
    check(rounded_progress, common_cases | {(1, 8): 13, (2, 3): 67}, ("int", "int"))
    check(
        truncated_progress,
        common_cases | {(1, 8): 12, (2, 3): 66, (-1, 0): None},
        ("int", "int"),
    )


def test_text_helpers(check):
    check(
        lambda text: abbreviate(text, 5),
        {None: None, "äöüßé": "äöüßé", "äöüßéx": "äö..."},
    )
    check(escape_brackets, {"School [2]": r"School \[2\]"})
    check(
        file_name,
        {
            None: "~null",
            "": "~empty",
            "~null": "%7Enull",
            "../x": "%2E.%2Fx",
            "_a*": "%5Fa%2A",
            "007": "007",
        },
    )


def test_collection_helpers(evaluate):
    assert evaluate(
        distinct_joined, [["b", "", None, "a", "b"], None], ("array<string>",)
    ) == ["b,a", ""]
    maps = [({"a": 1, "b": 2}, {"b": None, "c": 3}), (None, {"a": 1}), ({"a": 1}, None)]
    assert evaluate(overlay_maps, maps, ("map<string, int>",) * 2) == [
        {"a": 1, "b": None, "c": 3},
        {"a": 1},
        {"a": 1},
    ]


def test_contact_encryption_round_trips_and_invalid_values_pass_through(
    spark, evaluate
):
    # The keys, salts and contacts are dummy test values.
    settings = Settings.load(
        spark, contact_key="sixteen-byte-key", contact_salt="a.b (c"
    )
    plaintexts = ["ana@mail.example", "", " padded ", "a.b (c twice", "ünï\ncode" * 30]
    ciphertexts = evaluate(lambda text: encrypt(text, settings), plaintexts)
    assert (
        evaluate(
            lambda text: decrypt(text, settings),
            [f" {value} " for value in ciphertexts],
        )
        == plaintexts
    )

    invalid_inputs = [
        None,
        "",
        "plain@mail.example",
        "abcd",
        ciphertexts[0][:-5],
        ciphertexts[0][:64],
    ]
    assert (
        evaluate(lambda text: decrypt_or_original(text, settings), invalid_inputs)
        == invalid_inputs
    )
    for overrides in ({"contact_key": "another-16-bytes"}, {"contact_salt": "axb (c"}):
        wrong_settings = Settings.load(spark, **overrides)
        assert evaluate(
            lambda text, cfg=wrong_settings: decrypt(text, cfg), ciphertexts
        ) == [None] * len(ciphertexts)


def reference_slug(name: str | None) -> str | None:
    if name is None:
        return None
    name = name.strip("".join(map(chr, range(33))))
    if not re.search("%(?![0-9a-fA-F]{2})", name):
        name = unquote_plus(name)
    name = unicodedata.normalize("NFD", re.sub(r"\s", "-", name, flags=re.ASCII))
    return (
        "-".join(re.sub(r"[^A-Za-z0-9_.-]", "", name).replace("-", " ").lower().split())
        or None
    )


def test_slugs_match_full_unicode_decomposition(evaluate):
    rng = random.Random(3)
    tokens = [*" \t\n\x0b\x00+-_.%aZ9éÅßłअ😀", "%20", "%C3%A9", "%ff", "%+1", "é"]
    names = [
        None,
        " Café%20No.4 ",
        *("".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(500)),
    ]
    decomposable = [
        chr(code) for code in range(0x110000) if unicodedata.decomposition(chr(code))
    ]
    names.append("".join(decomposable))
    slugs = evaluate(slug, names)
    assert slugs[1] == "cafe-no.4" and slugs == [reference_slug(name) for name in names]
    assert evaluate(slug, slugs) == slugs


def test_name_slugs_count_collisions(spark, tables):
    rows = [
        ("organisation", row["id"], reference_slug(row["orgname"]))
        for row in read_rows(tables, "organisation")
    ]
    rows += [
        ("content", row["identifier"], reference_slug(row["name"]))
        for row in read_rows(tables, "content_catalog")
    ]
    slug_counts = Counter(
        (entity_type, name_slug) for entity_type, _, name_slug in rows if name_slug
    )
    assert_same_rows(
        collect_tuples(name_slugs(spark, tables)),
        [(*row, slug_counts[row[0], row[2]]) for row in rows],
    )
