"""Generate a small dataset of edge-case rows. All names, values and malformed text are synthetic.

Values are drawn from small pools so that duplicate keys, ties, cycles and dangling references
occur frequently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from carbonframe.sources.tables import SCHEMAS

LOADED_AT = datetime(2024, 1, 1, 23, 59, 59, 999_999, tzinfo=timezone.utc)
SOURCES = ["torkel:ledger", "a:one", "b:two", "A:one", "un/known: é"]
EDGE_CASE_NAMES = [
    'Say "hi", twice',
    "back\\slash\\",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "null",
    "#hash",
    "Émigré \N{EARTH GLOBE EUROPE-AFRICA}",
    '"',
    "x" * 40_000,
]
CHAIN_LENGTH = 70

_UNITS = [
    "t CO2e",
    "t CO2e",
    "kt CO2e",
    "Gg CO2e",
    "kg CH4",
    "Mt CH4",
    "t N2O",
    "tCO2e",
    "t  CH4",
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    fields = (column.split() for column in SCHEMAS[table].replace("`", "").split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    actor_ids = (
        "XA XA XA XB T1 T2 XA-1 XA-2 XAC1 XAC2 XAC3 XAD5 XAD40 L1 L2 LT GONE".split()
    )
    core_tables = {
        "datasource": _build_datasources(),
        "actor": _build_actors(),
        "sector": _build_sectors(),
        "gwp": _build_gwp_factors(),
        "emissions": _generate_emissions(rng, actor_ids),
        "annual_series": _generate_series(rng, actor_ids),
        "targets": _generate_targets(rng, actor_ids),
    }

    def add_timestamps(row: tuple) -> tuple:
        return *row, LOADED_AT + timedelta(microseconds=rng.randrange(3)), LOADED_AT

    return {
        **{
            name: [add_timestamps(row) for row in rows]
            for name, rows in core_tables.items()
        },
        **_generate_raw_tables(rng),
        "package_lines": package_lines(generate_packages(rng)),
        "city_successors": _build_review_decisions(),
    }


def package_lines(files: Mapping[tuple[str, str], Sequence[str]]) -> list[tuple]:
    lines = [
        (*file_key, text) for file_key in sorted(files) for text in files[file_key]
    ]
    return [(3 * i - 10, *line) for i, line in enumerate(lines)]


def generate_packages(rng: Random) -> dict[tuple[str, str], list[str]]:
    """Generate valid data packages, followed by packages that cover each failure mode."""
    emissions_header = "id,actor_id,year,sector,emissions,units,datasource_id"
    years = ["1990", " +2001 ", "1990.0", "2147483648", "", "٣", "2020", "2021", "2022"]
    amounts = [
        "1.5",
        ".5e3",
        "5.",
        "-Infinity",
        "NaN",
        "nan",
        "1d",
        "0x1p3",
        "null",
        "7",
        "8",
        "9",
    ]
    timestamps = [
        "2024-02-29",
        " 2024-01-01 12:00:00",
        "2023-02-29",
        "2024-01-01T12:00:00",
        "",
        "2024",
    ]
    actor_ids = ["P1", "P2", "P3", "P4", "P5", "P6", "P7", "P8", "XA", "", "nowhere"]

    def generate_emissions_line() -> str:
        fields = [
            f"e{rng.randrange(60)}",
            rng.choice(["XA", "XA", "NA", "xa", "P3", "K9"]),
        ]
        fields += [
            rng.choice(years),
            rng.choice(["S1", "S1", "S9"]),
            rng.choice(amounts),
        ]
        fields += [
            '"t, ""net"""',
            "a:one",
            rng.choice(timestamps[:2] * 4 + timestamps),
            "surplus",
        ]
        return ",".join(fields[: rng.choice([8] * 9 + [5, 9])])

    def generate_actor_line() -> str:
        actor_type = rng.choice(["city"] * 8 + ["City", "city "])
        sovereign = rng.choice(["", "", "", *actor_ids])
        return f"{rng.choice(actor_ids)},Name,{rng.choice(actor_ids)},{actor_type},{sovereign}"

    chain = [f"K{level},Link,K{level - 1},adm2," for level in range(1, 30)]
    duplicated_chain = [line for line in chain for _ in range(2)]
    return {
        ("", "manifest.txt"): [
            "base ",
            "",
            "gone",
            " clash",
            "facts",
            "crowd",
            "base",
            "late",
        ],
        ("base", "datasource.csv"): [
            "name,id,published_date",
            "One,a:one,2020-01-01",
            "Two,b:two",
        ],
        ("base", "gas.csv"): ['"id","name"', "CH4,Methane"],
        ("base", "gwp.csv"): ["id,name,gwp100,gas_id", "g1,NULL,28,CH4"],
        ("base", "actor.csv"): [
            "id,type,name,is_part_of",
            'XA,country,"A, ""the""",XA',
            "",
        ]
        + ['NA,country,NA,""', "XA-1,adm1,back\\,XA"],
        ("base", "sector.csv"): [
            "id,name,parend_id,level",
            "ALL,All,null,0",
            "S1,One,ALL,1",
        ],
        ("base", "targets.csv"): ["id,unheard_of"],
        ("base", "Emissions.csv"): [emissions_header, "e0,XA,1990,S1,1,t CO2e,a:one"],
        ("clash", "datasource.csv"): ["id,name", "c:new,New", "a:one,Again"],
        ("clash", "gdp.csv"): [
            "id,year,actor_id,gdp,datasource_id",
            "g1,2000,XA,1e9,c:new",
        ],
        ("clash", "emissions.csv"): [
            emissions_header,
            *["e1,XA,1990,S1,1,t CO2e,a:one"] * 2,
        ],
        ("facts", "emissions.csv"): [emissions_header, "e1,XA,1990,S1,2,t CO2e,a:one"],
        ("facts", "population.csv"): ["id,year,actor_id,population,datasource_id"]
        + ["p1,2000,NA,8000000000,b:two"],
        ("facts", "targets.csv"): [
            "id,actor_id,target_type,target_value,baseline_year,target_year,url,datasource_id",
            "t1,XA,absolute reduction,50,1990,2030,u,a:one",
        ],
        ("crowd", "actor.csv"): ["id,name,is_part_of,type,sovereign_code"]
        + [
            *(generate_actor_line() for _ in range(60)),
            *duplicated_chain,
            "K0,Late,XA,adm1,",
            *chain[:20],
        ],
        ("crowd", "sector.csv"): [
            "id,name,parent_id,level",
            "S2,Two,S9,2",
            "S9,Nine,S1,1",
            " ",
        ],
        ("crowd", "emissions.csv"): [
            f"{emissions_header},created_at",
            *(generate_emissions_line() for _ in range(150)),
        ],
        ("crowd", "gas.csv"): ["", "N2O,Laughing gas"],
        ("late", "datasource.csv"): ["id,name", "c:new,New at last"],
        ("late", "gas.csv"): ["id,name", "id,name"],
        ("late", "emissions.csv"): [emissions_header, "e1,XA,1990,S1,3,t CO2e,a:one"],
        ("late", "gwp.csv"): ["id,name,gwp100,gas_id, year,year", "g2,Two,1,CH4,1,1"],
        ("unlisted", "actor.csv"): ["id,name,type", "U,Unlisted,city"],
        ("", "actor.csv"): ["id,name,type", "R,Root folder,city"],
    }


def _build_datasources() -> list[tuple]:
    dates = [
        datetime(2020, 1, 1),
        datetime(2021, 1, 1),
        datetime(2021, 1, 1),
        None,
        None,
    ]
    source_ids = [*SOURCES[:4], "never:cited"]
    return [
        (source, "Name", source[0], date, None, None)
        for source, date in zip(source_ids, dates)
    ]


def _build_actors() -> list[tuple]:
    actors = [
        ("EARTH", None, "planet", None),
        ("XA", None, "country", None),
        ("XA ", None, "country", "XA "),
        ("XB", "EARTH", "country", None),
        ("NA", "XB", "country", None),
        ("T1", None, "territory", "XA"),
        ("T2", "T1", "territory", "XA"),
        ("T3", None, "territory", "T1"),
        ("T4", None, "territory", "GONE"),
        ("T2C", "T2", "city", "XAD9"),
        ("T4C", "T4", "city", "L1"),
        ("XA-1", "XA", "adm1", None),
        ("XA-2", "XA-1", "adm2", "XA-1"),
        ("XAC1", "XA-2", "city", None),
        ("XAC2", "XA-2", "city", None),
        ("XAC3", "XAC1", "city", None),
        ("SELF", "SELF", "city", None),
        ("L1", "L2", "adm2", None),
        ("L2", "L3", "territory", "XB"),
        ("L3", "L1", "adm1", None),
        ("LT", "L1", "city", None),
        ("LOST", "GONE", "adm1", None),
        ("LOSTC", "LOST", "city", None),
        ("FREE", None, "city", None),
        ("XAD0", "XA-2", "adm2", None),
        *(
            (f"XAD{level + 1}", f"XAD{level}", "adm2", None)
            for level in range(CHAIN_LENGTH)
        ),
    ]
    source_overrides = {
        "XAD30": SOURCES[0],
        "T1": SOURCES[0],
        "XAD60": SOURCES[4],
        "FREE": "",
        "XB": None,
    }
    return [
        (
            actor_id,
            EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)],
            *attributes,
            source_overrides.get(actor_id, "a:one"),
        )
        for i, (actor_id, *attributes) in enumerate(actors)
    ]


def _build_review_decisions() -> list[tuple]:
    decisions = [
        ("XAC1", "GONE", "confirmed"),
        ("XAC1", "XAC2", "confirmed"),
        ("XAC2", "XAC3", "confirmed"),
        ("XAC3", "XAC1", "Confirmed"),
        ("LT", "SELF", "confirmed"),
        ("SELF", "SELF", "confirmed"),
        ("FREE", None, "confirmed"),
        ("XA-1", "XAC3", "confirmed"),
    ]
    return [(i, *decision, LOADED_AT) for i, decision in enumerate(decisions)]


def _build_sectors() -> list[tuple]:
    parents = {
        "ALL": None,
        "S1": "ALL",
        "MID": "ALL",
        "S2": "MID",
        "LAND.x": "MID",
        "S3": "LOST",
    }
    parents |= {
        "LAND": "RING",
        "RING": "LAND",
        "WOOD": "LAND",
        "OAK": "WOOD",
        "SELF": "SELF",
    }
    return [
        (sector_id, "Name", parent, "1", None, None)
        for sector_id, parent in parents.items()
    ]


def _build_gwp_factors() -> list[tuple]:
    return [
        ("b1", "Name", 25.0, "CH4", "panel:gwp-b"),
        ("b2", "Name", 28.0, "CH4", "panel:gwp-b"),
        ("b3", "Name", math.nan, "CH4", "panel:gwp-b"),
        ("b4", "Name", 2.0, "CO2e", "panel:gwp-b"),
        ("a1", "Name", 0.0, "N2O", "panel:gwp-a"),
        ("x1", "Name", 300.0, "N2O", None),
    ]


def _random_amount(rng: Random) -> float:
    edge_cases = [
        0.0,
        -0.0,
        -64.0,
        math.nan,
        math.inf,
        -math.inf,
        2.0**20,
        128.0,
        128.0,
    ]
    return (
        rng.choice(edge_cases) if rng.random() < 0.2 else float(rng.randrange(100, 999))
    )


def _generate_emissions(rng: Random, actor_ids: list[str]) -> list[tuple]:
    sectors = [row[0] for row in _build_sectors()] + ["UNKNOWN"]
    return [
        (
            f"e{i + 2}",
            rng.choice(actor_ids),
            rng.choice([1989, 2020, 2020, 2023]),
            rng.choice(sectors),
            _random_amount(rng),
            rng.choice(_UNITS[:1] * 8 + _UNITS),
            rng.choice(SOURCES[1:2] * 6 + SOURCES),
        )
        for i in range(2_000)
    ]


def _generate_series(rng: Random, actor_ids: list[str]) -> list[tuple]:
    def generate_row(index: int, series: str, units: list[str | None]) -> tuple:
        actor_year = rng.choice(actor_ids), rng.choice([1995, 2006, *range(2011, 2024)])
        source = rng.choice(SOURCES[1:2] * 6 + SOURCES)
        return (
            f"s{index}",
            series,
            *actor_year,
            _random_amount(rng),
            rng.choice(units),
            source,
        )

    context_series = ("population", "gdp", "energyconsumption")
    total_units = [*_UNITS[:1] * 12, *_UNITS, None]
    return [
        *(generate_row(i, "emissionstotalexlulucf", total_units) for i in range(700)),
        *(
            generate_row(i, name, [None, None, "x"])
            for name in context_series
            for i in range(600)
        ),
    ]


def _generate_targets(rng: Random, actor_ids: list[str]) -> list[tuple]:
    return [
        (
            f"t{i}",
            rng.choice(actor_ids),
            "absolute_reduction",
            rng.choice(
                [25.0, 50.0, 75.0, 100.0, 0.5, 0.0, -25.0, 150.0, math.nan, math.inf]
            ),
            rng.choice([2011, 2011, 2015, 1980, 2030]),
            rng.choice([2020, 2020, 2030, 2050, 2011, 20_300]),
            "https://pledges.example/a,b",
            rng.choice(SOURCES),
        )
        for i in range(150)
    ]


def _generate_raw_tables(rng: Random) -> dict[str, list[tuple]]:
    countries = ["XA", "XA", "XA", "NA", "XB", "xa", "T1", "null", "X", "", None]
    names = [
        "Alpha",
        "Alpha",
        "alpha ",
        "Alpine",
        'Be, "ta"',
        "Café",
        "a\nbreak",
        "null",
        "",
        None,
    ]
    subdivisions = [f"XA-{i}" for i in range(25)] + [
        "NA-1",
        "XA",
        " ",
        "null",
        "",
        None,
    ]
    pick = rng.choice
    subdivision_rows = [
        (
            pick(countries),
            pick(subdivisions),
            pick(names),
            "en",
            pick(subdivisions * 2 + [""]),
            "x",
        )
        for _ in range(45)
    ]
    chain = [f"XA-D{level}" for level in range(CHAIN_LENGTH)]
    cyclic_path = ["XB-T2", "XB-T1", "XB-R2", "XB-R1", "XB-R3", "XB-R2"]
    edges = [
        *zip(chain, [*chain[1:], ""]),
        *zip(cyclic_path, cyclic_path[1:]),
        ("XB-S", "XB-S"),
    ]
    subdivision_rows += [
        (code[:2], code, "Link", "en", parent, "x") for code, parent in edges
    ]
    coordinates = [
        "0000N 17959E",
        "0001S 18000W",
        "9000N 00000E",
        "9001N 00000E",
        "1060N 01000E",
        None,
    ]
    coordinates.append("4530S 00715W")
    location_codes = ["C1", "C2", "C3", "C4", "AC1", "D5", "-1", "C 1", "", None]
    return {
        "countries_raw": [("XA", "XAA", "1", "Alpha", None)]
        + [
            (pick(countries), pick(["A", "", None]), "1", pick(names), None)
            for _ in range(25)
        ],
        "sovereignty_raw": [("XA", "true", "")]
        + [
            (
                pick(countries),
                pick(["true", "TRUE", "false", " true", "", None]),
                pick(countries),
            )
            for _ in range(14)
        ],
        "subdivisions_raw": [(2 * i, *row) for i, row in enumerate(subdivision_rows)],
        "locations_raw": [
            (
                500 - i,
                pick([1, 3, 4]),
                "",
                pick(countries),
                pick(location_codes),
                pick(names),
            )
            + (pick(names), pick(["1", "2", "D3", "ZZ", "", None]), "", "", "", "")
            + (coordinates[i % len(coordinates)], 'a,"b"' if i % 7 else "one\r\ntwo")
            for i in range(300)
        ],
    }
