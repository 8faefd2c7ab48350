"""Test individual harmonization and loading steps on synthetic rows with hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from carbonframe.plans.defaults import RELEASE_TIME
from carbonframe.plans.places import steps as places
from tests.comparison import assert_rows
from tests.odd_tables import write_tables

COUNTRIES = [("XA", "Alpha"), ("XA", "Alpha"), ("NA", ""), ("XD", "In one list only")]
SOVEREIGNTY = [
    ("XA", "TRUE", ""),
    ("NA", "false", "XA"),
    ("XE", "", None),
    ("", "true", None),
]
SUBDIVISIONS = [
    (1, "XA", "XA-N", "North", "en", ""),
    (2, "XA", "XA-N", "Nord", "fr", None),
    (3, "XA", "XA-1", "Deep", "en", "XA-9"),
    (4, "XA", "XA-9", "Middle", "en", "XA-N"),
    (5, "XA", "XA-S", "Child", "en", "XA-N"),
    (6, "XA", "XA-S", "South", "en", ""),
    (7, "XA", "XA-N", "North", "de", ""),
    (8, "NA", "NA-R", "", "en", "NA-R"),
    (9, "XD", "", "No code", "en", ""),
]
LOCATIONS = [
    (1, "XA", "", ".ALPHA", "", ""),
    (2, "XA", "AAA", "Café", "Cafe", "N"),
    (3, "XA", "BBB", "Lost", "Lost", "ZZ"),
    (4, "NA", "CCC", "Dune", "Dune", ""),
    (5, "XD", "DDD", "Dale", "Dale", None),
    (6, None, "EEE", "Edge", "Edge", "N"),
]
PACKAGES = {
    ("", "manifest.txt"): {1: "b", 2: "a"},
    ("b", "datasource.csv"): {
        10: "id,name,published_date",
        11: "s,Source,2020-02-29",
        12: "t,,2021-02-29",
    },
    ("b", "actor.csv"): {
        20: "type,id,name,is_part_of,datasource_id",
        21: "city,X,Early,C,s",
        22: "country,C,NA,null,s",
        23: "City,Y,Own parent,Y,gone",
        24: "",
        25: "city,Z,Long,C,s,surplus",
    },
    ("a", "actor.csv"): {30: "id,name,type", 31: "C,Again,country"},
    ("a", "emissions.csv"): {
        40: "id,actor_id,year,sector,emissions,units,datasource_id,created_at",
        41: "e,C,2020,ALL,1,t CO2e,s,2024-01-02 03:04:05",
    },
    ("a", "targets.csv"): {
        50: "id,actor_id,target_type,target_value,baseline_year,target_year,url,datasource_id",
        51: "t1,C,absolute reduction, 50 ,+1990,2030,NULL,s",
        52: 't2,Q,absolute_reduction,1d,1990.0,"null",,s',
    },
    ("unlisted", "actor.csv"): {60: "id,name,type", 61: "Q,,town"},
}
CREATED = datetime(2024, 1, 2, 3, 4, 5)

# Each case is (step, filter condition, selected columns, expected rows).
PLACE_CASES = [
    (places.subdivision_fields, "line_id = 9", "*", [(9, "XD", "", "No code", "")]),
    (
        places.subdivision_names,
        "line_id > 6",
        "id, name",
        [("XA-N", "North"), ("NA-R", None)],
    ),
    (
        places.subdivision_levels,
        "line_id < 4",
        "line_id, type",
        [(1, "adm1"), (2, "adm1"), (3, "adm2")],
    ),
    (
        places.subdivision_parents,
        "line_id < 4",
        "line_id, is_part_of",
        [(1, "XA"), (2, "XA"), (3, "XA-9")],
    ),
    (places.distinct_subdivisions, "id = 'XA-N'", "name", [("North",), ("Nord",)]),
    (
        places.chosen_subdivisions,
        "id IN ('XA-N', 'XA-S')",
        "id, name",
        [("XA-N", "North"), ("XA-S", "South")],
    ),
    (
        places.sourced_subdivisions,
        "true",
        "datasource_id",
        [("codebook:subdivisions",)] * 5,
    ),
    (
        places.sorted_subdivisions,
        "true",
        "position, id",
        [(1, "XA-N"), (2, "XA-S"), (3, "NA-R"), (4, "XA-1"), (5, "XA-9")],
    ),
    (
        places.subdivisions_parents_first,
        "true",
        "position, id",
        [(1, "XA-N"), (2, "XA-S"), (3, "XA-9"), (4, "XA-1"), (None, "NA-R")],
    ),
    (
        places.subdivision_ancestors,
        "id IN ('XA-1', 'NA-R')",
        "id, ancestor_id, distance",
        [
            ("XA-1", "XA-1", 0),
            ("XA-1", "XA-9", 1),
            ("XA-1", "XA-N", 2),
            ("NA-R", "NA-R", 0),
        ],
    ),
    (
        places.subdivision_sovereigns,
        "line_id > 6",
        "*",
        [(7, "XA-N", "XA", "country", None), (8, "NA-R", "NA", "territory", "XA")],
    ),
    (
        places.country_types,
        "true",
        "*",
        [("XA", "country", 7), ("NA", "territory", 1), ("XE", "territory", 0)],
    ),
    (
        places.located_lines,
        "true",
        "name",
        [("Cafe",), ("Lost",), ("Dune",), ("Dale",)],
    ),
    (
        places.city_ids,
        "true",
        "*",
        [(2, "XAAAA"), (3, "XABBB"), (4, "NACCC"), (5, "XDDDD")],
    ),
    (
        places.city_parents,
        "true",
        "line_id, is_part_of",
        [(2, "XA-N"), (3, "XA-ZZ"), (4, "NA"), (5, "XD")],
    ),
    (places.cities_with_known_parents, "true", "id", [("XAAAA",), ("NACCC",)]),
    (
        places.countries_and_subdivisions,
        "id IN ('XA', 'NA', 'XD', 'XA-N')",
        "id, is_part_of, sovereign_code",
        [("XA", None, None), ("NA", None, "XA"), ("XA-N", "XA", None)],
    ),
    (
        places.places_under_planet,
        "type != 'adm2'",
        "id, is_part_of",
        [
            ("EARTH", None),
            ("XA", "EARTH"),
            ("NA", "EARTH"),
            ("XA-N", "XA"),
            ("XA-S", "XA"),
        ],
    ),
    (
        places.package_fields,
        "id LIKE 'NA%'",
        "id, name, is_part_of, sovereign_code",
        [("NA", "", "", "XA"), ("NA-R", "", "NA-R", "")],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "countries_raw": [(code, None, None, name, None) for code, name in COUNTRIES],
        "sovereignty_raw": SOVEREIGNTY,
        "subdivisions_raw": [(*row, "region") for row in SUBDIVISIONS],
        "locations_raw": [
            (line_id, 1, "", *fields, *[""] * 6) for line_id, *fields in LOCATIONS
        ],
        "package_lines": [
            (line_id, *file_key, text)
            for file_key, lines in PACKAGES.items()
            for line_id, text in lines.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("steps"), tables)


@pytest.mark.parametrize(
    "step, condition, columns, expected",
    [pytest.param(*case, id=case[0].__name__) for case in (*PLACE_CASES,)],
)
def test_step_returns_expected_rows(
    spark, data_dir, step, condition, columns, expected
):
    assert_rows(
        step(spark, data_dir).filter(condition).selectExpr(*columns.split(", ")),
        expected,
    )
