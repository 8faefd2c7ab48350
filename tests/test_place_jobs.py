"""Test the place harmonization jobs on a data directory of synthetic raw files."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from carbonframe.plans.loading.queries import manifest_load_plan
from carbonframe.plans.places import harmonize
from carbonframe.plans.places.queries import location_drop_report
from carbonframe.sources.tables import create_local_df

RAW_FILES = {
    "countries/raw/countries.csv": """\
#country_code_alpha2,country_code_alpha3,numeric_code,name_short,name_long
XB,XBB,903,Beta Isle,Beta Isle
XB,XBB,903,Beta Isle,Beta Isle
XA,XAA,901,Alphé,"Alphé, the ""Old"" Republic"
NA,NAX,902,Nalia,Nalia
XC,XCC,904,null,Cold Shelf
XD,XDD,905,Unmatched,Unmatched
""",
    "countries/raw/countries-sovereignty.csv": """\
#country_code,is_independent,sovereign_country_code
XA,true,
NA,TRUE,
XB,false,XA
XC,,
""",
    "subdivisions/raw/subdivisions.csv": """\
#country_code_alpha2,subdivision_code_iso3166-2,subdivision_name,parent_subdivision
XA,XA-N,North,
XA,XA-N,Nord,
XA,XA-1,Deep,XA-9
XA,XA-9,Middle,XA-N
XA,XA-5,Side,XA-N
XA,XA-S,South child,XA-N
XA,XA-S,South,
XA,XA-0,Ring,XA-0
XC,XC-K,Kar,
""",
    "locations/raw/part 2.csv": """\
,XA,,.ALPHE,,,,,,,,
,XA,AAA,Café,Cafe,N,1-------,AI,2401,,,
+,XA,AAA,Later,Later,N,1-------,AI,2401,,,
,XA,BBB,Lost,Lost,ZZ,1-------,AI,2401,,,
,XA,BBB,Found,Föund,,1-------,AI,2401,,,
,NA,DDD,Dune,Dune,,1-------,AI,2401,,,
""",
    "locations/raw/part 10.csv": ",XA,AAA,Repeat,Repeat,S,1-------,AI,2401,,,\n",
}


@pytest.fixture
def data_dir(spark, tmp_path) -> Path:
    for name, text in RAW_FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            text, encoding="latin-1" if name.startswith("locations") else "utf-8"
        )
    return tmp_path


def read_output_rows(output_dir: Path, *columns: str) -> list[tuple]:
    contents = (
        part.read_text(encoding="utf-8") for part in sorted(output_dir.glob("part-*"))
    )
    records = (
        record for text in contents for record in csv.DictReader(text.splitlines())
    )
    return [tuple(record[column] for column in columns) for record in records]


def test_unknown_actor_type_raises_error(spark):
    actors_df = create_local_df(
        spark, [("A", "city"), ("B", "City")], "id string, type string"
    )
    with pytest.raises(SparkRuntimeException, match="'City'"):
        harmonize.require_known_types(actors_df).collect()
