"""Workbook decoding and CSV round trips, on rows the tests build and on the tables."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from crease.plans import exports
from crease.plans.common import FIXTURE_COLUMNS, Tables
from crease.plans.stadiums import merge_workbooks_into_registry, workbook_problems, workbook_rows

_WORKBOOK = (
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_RELS = (
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
)


def _cell(ref, value, strings):
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if value.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value[7:]}</t></is></c>'
    strings.append(value)
    return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'


def make_workbook(rows):
    """A minimal ``.xlsx`` file (zip of XML parts) holding ``rows`` in its first sheet."""
    strings: list[str] = []
    xml_rows = []
    for r, values in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + i)}{r}", v, strings) for i, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + "".join(xml_rows)
        + "</sheetData></worksheet>"
    )
    shared = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        + "".join(f"<si><t>{s}</t></si>" for s in strings)
        + "</sst>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)
    return buf.getvalue()


HEADER = ["Stadium", "Year", "Latitude", "Longitude", "Country", "Pitch Soil Type", "Wind Condition", "Notes"]


@pytest.fixture
def workbook_files(spark):
    when = dt.datetime(2024, 1, 1)
    good = make_workbook(
        [
            HEADER,
            ["Ground A", 2019, 12.5, 77.25, "India", "clay", "calm", None],
            ["Ground B", "2020", "-33.8", "151.2", "Australia", "loam", "windy", "numbers as text"],
            [None, None, None, None, None, None, None, None],
            ["Ground C", 2020.5, 95, 10, "X", "sand", "calm", "bad year and latitude"],
            ["", 2021, 1, 1, "X", "sand", "calm", "no stadium"],
        ]
    )
    later = make_workbook([HEADER, ["Ground A", 2019, 13.0, 78.0, "India", "clay", "breezy", "resubmitted"]])
    return spark.createDataFrame(
        [
            ("good.xlsx", when, bytearray(good)),
            ("later.xlsx", when + dt.timedelta(days=1), bytearray(later)),
            # Made up for the test: bytes that are not a workbook.
            ("broken.xlsx", when, bytearray(b"not a zip file")),
        ],
        "file_name string, modified_at timestamp, content binary",
    )


def test_workbook_rows_are_typed_and_blank_rows_skipped(workbook_files):
    rows = {(r.file_name, r.row_number): r for r in workbook_rows(workbook_files).collect()}
    assert set(rows) == {("good.xlsx", 2), ("good.xlsx", 3), ("good.xlsx", 5), ("good.xlsx", 6), ("later.xlsx", 2)}
    a = rows[("good.xlsx", 2)]
    assert (a.stadium, a.year, a.latitude, a.longitude, a.pitch_soil_type) == ("Ground A", 2019, 12.5, 77.25, "clay")
    b = rows[("good.xlsx", 3)]
    assert (b.year, b.latitude, b.longitude) == (2020, -33.8, 151.2)
    assert rows[("good.xlsx", 5)].year is None


def test_workbook_problems_quarantine_files_and_rows(workbook_files):
    got = sorted(((r.file_name, r.row_number, r.reason) for r in workbook_problems(workbook_files).collect()), key=repr)
    want = [
        ("broken.xlsx", None, "unreadable_file"),
        ("good.xlsx", 5, "bad_year"),
        ("good.xlsx", 5, "bad_coordinates"),
        ("good.xlsx", 6, "missing_stadium"),
    ]
    assert got == sorted(want, key=repr)


def test_registry_merge_takes_the_latest_workbook_row(spark, workbook_files):
    registry = spark.createDataFrame(
        [
            ("Ground A", 2019, 1.0, 2.0, "India", "Town", 100, "grass", "calm"),
            ("Ground A", 2019, 1.5, 2.5, "India", "Town", 100, "grass", "calm"),
            ("Ground Z", 2019, 3.0, 4.0, "Nowhere", "City", 50, "clay", "windy"),
        ],
        "stadium string, year int, latitude double, longitude double, country string, city string, "
        "capacity long, pitch_soil_type string, wind_condition string",
    )
    merged = merge_workbooks_into_registry(registry, workbook_rows(workbook_files))
    by_key = {}
    for r in merged.collect():
        by_key.setdefault((r.stadium, r.year), []).append(r)
    assert [(r.latitude, r.wind_condition, r.source) for r in by_key[("Ground A", 2019)]] == [(13.0, "breezy", "workbook")]
    assert by_key[("Ground Z", 2019)][0].source == "registry"
    assert ("Ground B", 2020) in by_key
    again = merge_workbooks_into_registry(merged.where(F.col("source") == "registry").drop("source"), workbook_rows(workbook_files))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_fixtures_csv_export_reads_back_to_the_same_rows(spark, small_dir):
    original = Tables(spark, small_dir).fixtures.select(*FIXTURE_COLUMNS)
    back = exports.fixtures_csv_export(spark, small_dir)
    assert back.schema == exports.FIXTURES_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_workbook_numbers_are_read_strictly(spark):
    # Made-up sheet for the test.
    rows = [["Stadium", "Year", "Latitude", "Longitude"], ["A", "99999999999", "12d", 3], ["B", "2019.0", " 1e1 ", "n/a"]]
    files = spark.createDataFrame([("a.xlsx", dt.datetime(2020, 1, 1), make_workbook(rows))], "file_name string, modified_at timestamp, content binary")
    got = [(r.stadium, r.year, r.latitude, r.longitude) for r in workbook_rows(files).orderBy("row_number").collect()]
    assert got == [("A", None, None, 3.0), ("B", 2019, 10.0, None)]
