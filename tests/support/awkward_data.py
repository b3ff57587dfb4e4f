"""Generate a small synthetic dataset with deliberately corrupted rows.

Values have low cardinality, so ties, duplicates and boundary values are common. The data is skewed:
one set, one municipality and one station each account for about a third of their table's rows.
"""

import csv
from datetime import datetime
from random import Random

from gridgauge.sources.indicators import HEADERS
from tests.support.building import (
    POPULATION_HEADER,
    STATION_HEADER,
    make_csv_file,
    make_file_rows,
    live_station,
    make_feed_message,
    make_indicator_row,
    make_sheet_rows,
    make_station_file,
    make_municipality_rows,
)

SET_IDS = [
    "1",
    "01",
    "10",
    "9",
    "a",
    "A",
    "é",
    "  ",
    "4300001",
    *map(str, range(20, 36)),
]
STATES = ["AA", "AA", "BB", "CC", "aa", "DD"]
CODES = [f"43{number:05}" for number in range(1, 40)]
NAMES = [
    "São João",
    "SAO JOAO",
    "Sao Joana",
    "Itá",
    "Ita",
    "Uá",
    "A",
    "Alto Alegre",
    "Alta Alegria",
]
INDICATORS = ["DEC", "FEC", "DECXN", "FECXN", "NumCon"]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "NA",
    "nan",
    "inf",
    "1d",
    "0x1p3",
    "1,2,3",
    "-",
    "1e999",
    "٣",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows keyed by source table name."""
    rng = Random(seed)
    return {
        "indicator_rows": _generate_reports(rng),
        "indicator_files": _generate_deliveries(rng),
        "set_municipalities": _generate_links(rng),
        "population_sheets": _generate_population(rng),
        "station_files": _generate_archive(rng),
        "station_feed": _generate_feed(rng),
        "feed_stations": _generate_register(rng),
        "municipality_locations": _generate_seats(rng),
    }


def _corrupt_row(rng: Random, row: tuple, rate: float = 0.02) -> tuple:
    def corrupt_cell(cell):
        if not isinstance(cell, str) or rng.random() > 2 * rate:
            return cell
        return rng.choice(MALFORMED_VALUES) if rng.random() < 0.5 else f"\t{cell}\xa0"

    return tuple(map(corrupt_cell, row))


def _generate_report(
    rng: Random, set_id: str, indicator: str, year: int, month: int
) -> tuple:
    values = [
        "0",
        "-0",
        ",5",
        "1,5",
        "2",
        "2,50",
        "3",
        "-1,25",
        "1.57",
        "1e1",
        "+4,",
        "7,125",
    ]
    values += [f"{rng.randrange(8)},{rng.randrange(100):02}" for _ in range(6)]
    if indicator == "NumCon":
        values = ["1.000", "1.000", "2500,5", "40.000", "0", "-5"]
    elif set_id == "9":
        values = ["900", "950", "980", "1"]
    elif set_id == "20":
        values = ["2"]
    row = make_indicator_row(
        set_id,
        indicator,
        rng.choice([year, year, f"{year}.0"]),
        rng.choice([month, f"{month:02}"]),
        rng.choice(values),
        rng.choice(
            ["2026-01-25", "2026-01-25", "2026-02-25", "2025-12-31", "2026-02-30"]
        ),
        rng.choice(["LUZ"] * 8 + ["luz", "Força", None]),
        rng.choice(
            ["Centro"] * 8 + ["CENTRO", "Cêntro", 'Sul; "B"', "Nº 2\nNorte", "Ø"]
        ),
    )
    return _corrupt_row(rng, row)


def _generate_reports(rng: Random) -> list[tuple]:
    keys = [
        (set_id, indicator, year, month)
        for set_id in SET_IDS
        for indicator in [*INDICATORS, "FECIP"]
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
        if rng.random() < 0.9
    ]
    keys += rng.choices(keys, k=800)
    keys += [
        ("1", rng.choice(INDICATORS), 2025, rng.randint(1, 3)) for _ in range(2800)
    ]
    keys += [
        ("1", "dec", year, month)
        for year in (2019, 2020, 2029, 2030)
        for month in (0, 1, 13)
    ]
    keys += [("unlinked", "DEC", 2025, 1), ("counted only", "NumCon", 2025, 2)]
    rng.shuffle(keys)
    return [_generate_report(rng, *key) for key in keys]


def _generate_deliveries(rng: Random) -> list[tuple]:
    header = list(HEADERS.values())
    files = {
        "empty.csv": b"",
        "header only.csv": make_csv_file([header]),
        "no date.csv": make_csv_file(
            [header[:-1], make_indicator_row("1", "DEC", 2026, 5, "1")[:-1]]
        ),
    }
    for index in range(6):
        column_order = rng.sample(range(len(header)), len(header))
        rows = [[f" {header[column]}" for column in column_order] + ["", "SigAgente"]]
        for _ in range(150):
            year, month = rng.choice([(2025, 1), (2025, 12), (2026, 3)])
            row = _generate_report(
                rng, rng.choice(SET_IDS), rng.choice(INDICATORS), year, month
            )
            fields = [row[column] for column in column_order] + ["surplus"] * 4
            rows.append(fields[: rng.choice([0, 5, 9, 9, 9, 9, 13])])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        files[f"{index}.csv"] = make_csv_file(
            rows, ["utf-8", "utf-8-sig"][index % 2], quoting=quoting
        )
    return make_file_rows(files)


def _generate_links(rng: Random) -> list[tuple]:
    def make_link(set_id: str, code: str) -> tuple:
        name = rng.choice(NAMES)[rng.randrange(2) :] + rng.choice(
            ["", "s", "ns", "nse"]
        )
        return _corrupt_row(rng, (set_id, code, name, rng.choice(STATES)), rate=0.05)

    codes = [*CODES, "430001", "4300001.0", "0000000"]
    links = [make_link(set_id, rng.choice(codes)) for set_id in SET_IDS * 2]
    links += [
        make_link(rng.choice([*SET_IDS[3:9], "silent"]), CODES[0]) for _ in range(25)
    ]
    return [
        *links,
        *links[:4],
        ("counted only", CODES[1], "Itá", "EE"),
        (None, None, None, None),
    ]


def _generate_population(rng: Random) -> list[tuple]:
    populations = [
        "4.999",
        "5.000",
        "20000",
        "120.000,5",
        "500.000",
        "731",
        "0",
        "-3",
        "7.500(1)",
    ]
    population_rows = [
        list(
            _corrupt_row(
                rng,
                ("AA", "43", code[2:].lstrip("0"), rng.choice(NAMES), population),
                0.03,
            )
        )
        for code in CODES[:-4] + CODES[:6]
        for population in [rng.choice(populations)]
    ]
    malformed_rows = [
        ["AA", "4", "n. 123456 (2)", "Longa", "9"],
        ["AA", "43", "sem", "Itá", "9"],
        ["AA"],
    ]
    title = ["Códigos", None, "Municípios", "População"]
    table = [
        title,
        [],
        POPULATION_HEADER,
        *population_rows,
        *malformed_rows,
        POPULATION_HEADER,
        *make_municipality_rows(500),
    ]
    return [
        *make_sheet_rows(
            "b.xls", 0, "Geral", [POPULATION_HEADER, *make_municipality_rows(500)]
        ),
        *make_sheet_rows(
            "b.xls",
            1,
            "Resumo municipal",
            [POPULATION_HEADER, *make_municipality_rows(499)],
        ),
        *make_sheet_rows("b.xls", 2, " municípios", table),
        *make_sheet_rows(
            "a.xlsx",
            0,
            "Folha",
            [["Código do município e população"], *make_municipality_rows(500)],
        ),
        *make_sheet_rows("c.xls", 0, "Notas", [["nada"]]),
    ]


def _generate_archive(rng: Random) -> list[tuple]:
    def make_lines(year: int, month: int, days: int, rain_first: bool) -> list[str]:
        lines = [
            "",
            " ",
            f"{year - 1}/12/31;2300 UTC;50;30;",
            f"{year}/02/30;0000 UTC;1;1",
            ";;",
        ]
        for day in range(1, days + 1):
            for hour in rng.sample(range(24), 23) + [0]:
                rain = rng.choice(["0", "0", ",2", "1.5", "9,9", "10", "12,4"])
                gust = rng.choice(["", "-9999", str(rng.randrange(4000) / 100)])
                time = rng.choice([f"{hour:02}00 UTC", f"{hour:02}:00"])
                measurements = (rain, gust) if rain_first else (gust, rain)
                cells = _corrupt_row(
                    rng, (f"{year}/{month}/{day:02}", time, *measurements)
                )
                lines.append(";".join(cell or "" for cell in cells))
        return lines

    swapped_header = " Data ;hora utc;rajada;Precipitação;PRECIPITACAO 2"
    valid_file = make_station_file("AA", "X", "X1", ["2025/03/09;0200 UTC;3;4"])
    files = {
        "2025/clock change.csv": valid_file,
        "2025/clock change (1).csv": valid_file,
        "2024/misfiled.csv": valid_file,
        "2025/empty.csv": b"",
        "2025/cut.CSV": valid_file[: valid_file.index(b"Data;")],
        "2025/header only.csv": make_station_file("AA", "Y", "Y1", []).rstrip(),
        "2025/no rain.csv": valid_file.replace(b"PRECIPITA", b""),
        "2025/no gust.csv": valid_file.replace(b"RAJADA", b""),
        "2024/no date.csv": valid_file.replace(b"Data;", b"DATA;"),
        "2025/no hour.csv": valid_file.replace(b"Hora UTC", b"Hora"),
        "2025/accented key.csv": valid_file.replace(
            b"ESTACAO", "ESTAÇÃO".encode("latin-1")
        ),
        "2025/repeated key.csv": valid_file.replace(
            b"ALTITUDE:;41,18", b"\xa0uf :; B:;B\x85"
        ),
        "2025/old/nested.csv": valid_file,
        "2025/ending.Csv": valid_file,
    }
    rows = make_file_rows(files)
    for index in range(22):
        year, standard_order = (2024 if index < 2 else 2025), index % 3 > 0
        body = make_lines(year, 2, rng.choice([3, 26, 28]), standard_order)
        body += make_lines(year, rng.randint(1, 12), 2, standard_order) + make_lines(
            year, 1, 1, standard_order
        )
        content = make_station_file(
            rng.choice([*STATES[:-1], ""]),
            rng.choice(["ALFA", "BETA", "NA", ""]),
            rng.choice(["A1", "A2", "A3", "A4", "A5", "T1"]),
            body,
            STATION_HEADER if standard_order else swapped_header,
            rng.choice(["\n", "\r\n", "\r"]),
            ["-30,05", "-29", "-31.5", "95", "", "-10", "-30,05"][index % 7],
        )
        rows.append(
            (f"{year}/{index}.csv", datetime(2026, rng.choice([1, 2]), 1), content)
        )
    return rows


def _generate_feed(rng: Random) -> list[tuple]:
    stations = ["T1"] * 4 + ["T2", "T3", "T4", "T5", "T6", " T1", "", None]
    # Cover the year boundary, the end of January and a daylight saving time transition.
    hours = [*range(-40, 50), *range(720, 770), *range(1600, 1620)]
    messages = []
    for index in range(900):
        row = make_feed_message(
            index - 50,
            rng.choice(stations),
            rng.choice(hours),
            rain=rng.choice(["0", "0", "0", ",2", "9,9", "10", "31,5", "-9999", None]),
            gust=rng.choice(["3", "14,9", "15", "22,5", "-9999", None]),
            delay=rng.choice([0.25, 0.25, -0.0001, 3, 24, 24.0001, 24.001, 90]),
        )
        messages.append((*row[:2], *_corrupt_row(rng, row[2:])))
    messages += [
        make_feed_message(1000, "T7", 3),
        make_feed_message(1001, "T8", 1613),
        make_feed_message(1002, "T1", 1619),
    ]
    messages += rng.choices(messages, k=150)
    rng.shuffle(messages)
    return messages


def _generate_register(rng: Random) -> list[tuple]:
    locations = [
        ("-10,5", "-50"),
        ("-10,5", "-50"),
        ("-10,501", "-50"),
        ("0", "180"),
        ("0", "-179,9"),
        ("90", "10"),
        ("91", "0"),
        (None, "3"),
    ]
    locations += [
        (str(rng.uniform(-30, 5)), str(rng.uniform(-70, -35))) for _ in range(20)
    ]
    locations += [("-10,5", "-50")] * 12
    stations = [
        live_station(f"T{index}", rng.choice([*STATES, " AA", None]), *location)
        for index, location in enumerate(locations, start=1)
    ]
    return [station for station in stations if station[0] != "T5"]


def _generate_seats(rng: Random) -> list[tuple]:
    latitudes = (
        ["-30,05"] * 6
        + [str(-33 + 0.3 * step) for step in range(14)]
        + ["60", "91", None]
    )
    return [
        (code, rng.choice(latitudes), "-51,17") for code in [*CODES, "0000000", " 1"]
    ]
