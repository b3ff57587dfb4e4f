"""Test column functions against explicit cases and pure Python reference implementations."""

import math
import re
import struct
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridgauge.functions import cells, dates, numbers, statistics, text
from gridgauge.functions.geography import great_circle_km
from gridgauge.storage.tables import create_local_dataframe
from gridgauge.storage.workspace import materialize
from tests.support.comparing import collect_rows


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict, data_type: str = "string"):
        # Materialize the input so tasks evaluate the expression; the planner would do it for local rows.
        input_df = materialize(
            create_local_dataframe(
                spark, [(value,) for value in cases], f"given {data_type}"
            )
        )
        results = [
            row[0] for row in collect_rows(input_df.select(column_fn(col("given"))))
        ]
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    cases = {
        " a ": "a",
        "\ta b\xa0": "a b",
        "  ": "",
        "": "",
        "à": "à",
        " é\x85": "é",
        None: None,
    }
    check(
        text.strip, cases | {"\x00a\N{ZERO WIDTH SPACE}": "\x00a\N{ZERO WIDTH SPACE}"}
    )


def test_clean_matches_null_tokens_before_stripping(check):
    cases = {
        "NA": None,
        " NA": "NA",
        "na": "na",
        "#N/A N/A": None,
        "": None,
        " ": "",
        " 01": "01",
    }
    check(text.clean, cases)


def test_fold_text(check):
    cases = {
        " Município ": "MUNICIPIO",
        "São  João": "SAO  JOAO",
        "Nº": "No",
        "m²": "M2",
        "Ø": "",
    }
    cases |= {
        "Straße ½": "STRASSE 12",
        "Para\N{COMBINING ACUTE ACCENT}": "PARA",
        None: None,
    }
    check(text.fold_text, cases)


def test_fold_text_matches_unicodedata_for_every_character(check):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    assigned_chars = [
        character for character in characters if unicodedata.category(character) != "Cn"
    ]
    inputs = [
        f"<{''.join(assigned_chars[start : start + 500])}>"
        for start in range(0, len(assigned_chars), 500)
    ]
    decomposed = (unicodedata.normalize("NFKD", value.upper()) for value in inputs)
    check(
        text.fold_text,
        dict(zip(inputs, (re.sub(r"[^\0-\x7f]", "", value) for value in decomposed))),
    )


def test_parse_whole_number(check):
    valid = {
        "2025": 2025,
        "2025.0": 2025,
        "01": 1,
        "\xa0-3 ": -3,
        "2.025e3": 2025,
        "+7.": 7,
    }
    boundary = {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e30": None}
    invalid = dict.fromkeys(["1.5", "2.025", "2O25", "1,0", "", "1d", "٣", None])
    check(numbers.parse_whole_number, valid | boundary | invalid)


def test_parse_grouped_number_treats_all_dots_as_thousands_separators(check):
    valid = {"1,57": 1.57, "1.234,56": 1234.56, ",50": 0.5, "-2,5": -2.5, "1.57": 157.0}
    invalid = dict.fromkeys(
        ["x", "nan", "inf", "1d", "0x1p3", "1,2,3", "7.500(1)", "", ".", "1e999"]
    )
    check(numbers.parse_grouped_number, valid | invalid)


def test_parse_decimal_point_rejects_possible_thousands_separators(check):
    valid = {
        "1.57": 1.57,
        " 0.125": 0.125,
        ".500": 0.5,
        "1234.567": 1234.567,
        "-2.5": -2.5,
    }
    invalid = [
        "1.234",
        "-12.000 ",
        "1.234,5",
        "1.234.567",
        "1,57",
        "157",
        ".",
        "",
        None,
    ]
    check(numbers.parse_decimal_point, valid | dict.fromkeys(invalid))


def test_parse_measure_matches_python_on_random_input(check):
    def parse_with_python(value: str) -> float | None:
        try:
            number = float(value.replace(",", "."))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    rng = Random(0)
    inputs = {
        "".join(rng.choices("0019,.-+eE \nd", k=rng.randrange(7))) for _ in range(20000)
    }
    check(
        numbers.parse_measure,
        {value: parse_with_python(value) for value in inputs | {"9" * 400, "1" * 40}},
    )


def test_parse_measure_normalizes_negative_zero(check):
    check(
        lambda column: numbers.parse_measure(column).cast("string"),
        {"-0": "0.0", " -0e1": "0.0"},
    )


def test_format_decimal_comma_uses_shortest_form_without_exponent(check):
    def format_with_python(number: float) -> str:
        integer_part, _, fraction = format(Decimal(repr(number)), "f").partition(".")
        return f"{integer_part},{fraction or 0}"

    rng = Random(0)
    values = [0.0, 0.5, 1200.0, 1e7, 11904961.0, -1.5e-7, 0.001, 2e23, 5e-324, 1 / 3]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(10), 4) for _ in range(2000)
    ]
    values += filter(math.isfinite, struct.unpack("300d", rng.randbytes(2400)))
    cases = {value: format_with_python(value) for value in values}
    check(numbers.format_decimal_comma, cases | {None: None}, "double")


def test_parse_date_and_publication_date(check):
    valid = {"2025/01/05": date(2025, 1, 5), " 2025/1/5": date(2025, 1, 5)}
    invalid = dict.fromkeys(
        ["2025/02/30", "2025-01-05", "25/1/5", "0000/1/1", "2025/1/5 3", None]
    )
    check(dates.parse_date, valid | invalid)
    invalid = dict.fromkeys(["2025-1-5", "05/01/2025", "2025-02-29"])
    check(dates.parse_publication_date, {"2024-02-29\t": date(2024, 2, 29)} | invalid)


def test_parse_hour_of_day(check):
    invalid = dict.fromkeys(["2400 UTC", "0730 UTC", "7:00", "0700", "0700 utc", None])
    check(
        dates.parse_hour_of_day, {"0700 UTC": 7, " 23:00": 23, "0000 UTC": 0} | invalid
    )


def test_hour_in_session_timezone_dst_gap_is_not_shifted(check):
    def to_2am_timestamp(day):
        return dates.epoch_hour_to_timestamp(
            dates.to_epoch_hour(dates.parse_date(day), 2)
        )

    check(
        to_2am_timestamp,
        {"2025/3/9": datetime(2025, 3, 9, 2), "1969/1/1": datetime(1969, 1, 1, 2)},
    )


def test_municipality_codes_are_zero_padded_but_not_truncated(check):
    cases = {
        ("43", "1"): "4300001",
        ("5", "123 (2)"): "0500123",
        ("43", "123456"): "43123456",
        ("43", "abc"): None,
    }
    check(
        lambda parts: cells.municipality_code(parts[0], parts[1]),
        cases,
        "array<string>",
    )


def test_tokens_match_in_any_cell_but_not_across_cell_boundaries(check):
    cases = {("Códigos", None, "municípios"): True, ("CO", "D MUNIC"): False, (): False}
    check(
        lambda row: cells.row_has_tokens(row, ["COD", "MUNIC"]), cases, "array<string>"
    )


def test_extract_metadata_value_uses_last_occurrence_of_key(check):
    cases = {
        "UF:;A\n uf :; B:;C ": "B:;C",
        "UF:;\nX:;Y": "",
        "X:;UF:;A": None,
        "UF;A": None,
    }
    check(lambda lines: cells.extract_metadata_value(lines, "UF"), cases)


def test_great_circle_distances(check):
    def compute_rounded_km(coordinates):
        return F.round(great_circle_km(*(coordinates[index] for index in range(4))), 3)

    cases = {
        (5, 5, 5, 5): 0,
        (0, 179.5, 0, -179.5): 111.195,
        (90, 0, -90, 0): 20015.087,
    }
    check(compute_rounded_km, cases, "array<double>")


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(1, 3), (2, 5), (3, 7), (9, None)], (1, 2)),
        ([(1, 4), (2, 4)], (None, 0)),
        ([(0.1 + 0.2, 1), (0.3, 2)], (None, None)),
        ([(1, 1)], (None, None)),
        ([], (None, None)),
    ],
)
def test_correlation_and_slope(spark, points, expected):
    x, y = col("x"), col("y")
    points_df = create_local_dataframe(spark, points, "x double, y double")
    result = points_df.agg(statistics.correlation(x, y), statistics.slope(x, y)).first()
    assert tuple(result) == pytest.approx(expected)
