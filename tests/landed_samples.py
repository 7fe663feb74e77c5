"""Small landed files built for the tests. All names, codes and values are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

BOM = b"\xef\xbb\xbf"

# A portal file: three sex lines of one area, an empty unit, junk cells.
PORTAL_CSV = (
    "GeoAreaCode,GeoAreaName,Sex,Units,2019,2020\n"
    "404,Kenya,FEMALE,PERCENT,51,<5\n"
    "404,Kenya,MALE,,49,50\n"
    "410,\"Korea, Rep.\",BOTHSEX,PERCENT,95,NaN\n"
    "1,World,BOTHSEX,PERCENT,70,71\n"
)
# A generic wide file with a stray five-digit column and a code column.
GENERIC_CSV = "Country,Code,Note,2019,2020,20201\nPeru,PER,x,80,,7\n"
# The same without a code column: codes come from the names.
GENERIC_NO_CODE_CSV = "Country,Note,2019,2020,20201\nPeru,x,80,,7\nAtlantis,,1,2,3\n"
# A long file whose first two headers differ only in case.
LONG_CSV = "Ref_Area,REF_AREA,TIME_PERIOD,OBS_VALUE\r\nNepal,NPL,2020,80\r\nNepal,NPL,2021.0,..\r\n\r\nNepal,NPL,2020/21,75\r\n"
# Quoting: a comma, a line break and a doubled quote inside fields; a short and a long record.
TRICKY_CSV = 'a,b,c\n"x, y","line\nbreak","say ""hi"""\nshort\n1,2,3,4\n'
PORTAL_NO_YEARS_CSV = "GeoAreaCode,GeoAreaName,Sex\n1,World,BOTHSEX\n"

BULK_MEMBER = (
    '"Data Source","Example",\n\n"Last Updated Date","2025-01-01",\n\n'
    '"Country Name","Country Code","Indicator Name","Indicator Code","2019","2020",\n'
    '"Kenya","KEN","Completion","SE.PRM.CMPT.ZS","..","60",\n'
    '"Korea, Rep.","KOR","Completion","SE.PRM.CMPT.ZS","99.5","",\n'
    '"World","WLD","Completion","SE.PRM.CMPT.ZS","89","90",\n'
)


def bulk_zip(with_data: bool = True) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("Metadata_Indicator_API_SE.PRM.CMPT.ZS_DS2_en_csv_v2.csv", "INDICATOR_CODE\nSE.PRM.CMPT.ZS\n")
        if with_data:
            z.writestr("API_SE.PRM.CMPT.ZS_DS2_en_csv_v2.csv", BOM + BULK_MEMBER.encode())
    return buf.getvalue()


def _cell(ref: str, text: str, kind: str) -> str:
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'
    if kind == "shared":
        return f'<c r="{ref}" t="s"><v>{text}</v></c>'
    return f'<c r="{ref}"><v>{text}</v></c>'


def workbook(rows: list[list[tuple[str, str, str]]], shared: list[str]) -> bytes:
    """An .xlsx with one sheet; each cell is (ref, text, kind) with kind inline, shared or number."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = "".join(
        f'<row r="{ref_row}">' + "".join(_cell(*c) for c in cells) + "</row>"
        for ref_row, cells in ((int(cells[0][0].lstrip("ABCDEFGHIJ")), cells) for cells in rows)
    )
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>'
    sst = f'<sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    book = (
        f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


# A portal workbook: shared and inline strings, a number as stored, a missing cell (C3).
PORTAL_XLSX = workbook(
    [
        [("A1", "GeoAreaCode", "inline"), ("B1", "0", "shared"), ("C1", "2019", "inline"), ("D1", "2020", "inline")],
        [("A2", "524", "number"), ("B2", "1", "shared"), ("C2", "61.50", "number"), ("D2", "62", "number")],
        [("A3", "604", "number"), ("B3", "Peru", "inline"), ("D3", "n/a", "inline")],
    ],
    shared=["GeoAreaName", "Nepal"],
)

LANDED = [
    (1, "raw/unesco/load_1/SDG_4.2.2.csv", PORTAL_CSV.encode()),
    (2, "raw/unesco/load_1/SDG_4.2.2.xlsx", PORTAL_XLSX),
    (3, "raw/unesco/load_1/SDG_4.c.1_prim.csv", GENERIC_CSV.encode()),
    (4, "raw/unesco/load_1/SDG_4.a.1_elec.CSV", BOM + LONG_CSV.encode()),
    (5, "raw/unesco/load_1/SDG_4.a.1_elec.xls", b"\xd0\xcf\x11\xe0 not a workbook"),
    (6, "raw/unesco/load_1/README.txt", b"made up notes"),
    (7, "raw/unesco/load_2/SDG_4.c.1_prim.csv", GENERIC_NO_CODE_CSV.encode()),
    (8, "raw/unesco/load_2/SDG_4.5.1_GPI_SEC.xls", b"\xd0\xcf\x11\xe0 not a workbook"),
    (9, "raw/unesco/load_2/SDG_4.1.1_read_meta.csv", PORTAL_NO_YEARS_CSV.encode()),
    (10, "raw/wb/load_1/wb_SE.PRM.CMPT.ZS.zip", bulk_zip()),
    (11, "raw/wb/load_1/wb_SE.PRM.CMPT.ZS_prev.zip", bulk_zip(with_data=False)),
    (12, "raw/misc/tricky.csv", TRICKY_CSV.encode()),
]


def landed_frame(spark, rows=LANDED):
    stamp = dt.datetime(2025, 1, 1)
    data = [(i, p, stamp + dt.timedelta(hours=i), len(c), bytearray(c)) for i, p, c in rows]
    return spark.createDataFrame(
        data, "file_id BIGINT, path STRING, landed_at TIMESTAMP, size_bytes BIGINT, content BINARY"
    )


ALIASES = [
    ("Kenya", "KEN"), ("Korea, Rep.", "KOR"), ("Peru", "PER"), ("Nepal", "NPL"), ("World", "WLD"),
    ("Nepal ", "NPL"),
]
CATALOG = [
    ("SE.PRM.CMPT.ZS", "Participation", "Participation_completion", "percent", "WorldBank", "higher", 1 / 6),
    ("SDG_4.2.2", "EarlyChildhood", "EarlyChildhood_participation", "percent", "UNESCO", "higher", 1 / 6),
    ("SDG_4.5.1_GPI_SEC", "Equity", "Equity_gender_parity", "ratio", "UNESCO", "parity", 1 / 6),
    ("SDG_4.a.1_elec", "Infrastructure", "Infrastructure_electricity", "percent", "UNESCO", "higher", 1 / 6),
    ("SDG_4.c.1_prim", "Teachers", "Teachers_trained", "percent", "UNESCO", "higher", 1 / 6),
]


def dimension_frames(spark):
    aliases = spark.createDataFrame(ALIASES, "alias STRING, area_code STRING")
    catalog = spark.createDataFrame(
        CATALOG, "indicator_id STRING, bucket STRING, alias STRING, unit STRING, source STRING, "
        "transform STRING, weight DOUBLE",
    )
    return aliases, catalog
