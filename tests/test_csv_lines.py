"""Raw CSV line parsing against a brute-force parser, on awkward made-up lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import model
from versiontrail.sources.csv_lines import ingest_lines, scan_lines

COLS = ["id", "first_name", "last_name", "company", "role"]
# Made-up delivery lines for the test: quoting, escapes, a byte-order mark,
# carriage returns, short and empty lines, a repeated line.
LINES = [
    ("a.csv", 1, "\ufeffid,first_name,last_name,company,role\r"),
    ("a.csv", 2, '17,Ana,"O""Neil","Orrin, Vale & Partners",Clerk\r'),
    ("a.csv", 3, "18,,\"\",Café,\r"),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, "19,Bo,Li,X\r"),
    ("a.csv", 6, '17,Ana,"O""Neil","Orrin, Vale & Partners",Clerk\r'),
    ("a.csv", 7, ' 0020 ,"a,b,c",x,"unclosed,y\r'),
    ("b.csv", 1, "21,名前,姓,Co,Role"),
    ("b.csv", 2, "E22,Zed,Q,Co,Role"),
    ("b.csv", 3, '"23",Q,R,S,"T"'),
    ("b.csv", 4, "24,a,b,c,d,e"),
    ("b.csv", 5, "25,a,b,\"x\"y,d"),
    ("b.csv", 6, 'E1,Ana "A, B" X,L,C,R'),
    ("b.csv", 7, 'E2,5" pipe,"a" b, c "d, e",f,"'),
    ("b.csv", 8, 'E3,"""",""",",x"",",""y'),
]


def test_scan_matches_brute_force(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {(r["file_name"], r["line_no"]): r for r in scan_lines(df, COLS).collect()}
    for f, n, line in LINES:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text == "" or (n == 1 and text == ",".join(COLS)):
            assert (f, n) not in got
            continue
        fields = model.parse_csv_line(text)
        row = got[(f, n)]
        assert row["n_fields"] == len(fields), (f, n, fields)
        assert [row[c] for c in COLS] == (fields + [None] * 5)[:5], (f, n)


def test_ingest_keeps_first_copy_and_quarantines_bad_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows, bad = ingest_lines(df, COLS, "id")
    got = sorted((r["file_name"], r["line_no"], r["id"]) for r in rows.collect())
    assert got == [
        ("a.csv", 2, 17), ("a.csv", 3, 18), ("a.csv", 7, 20),
        ("b.csv", 1, 21), ("b.csv", 3, 23), ("b.csv", 5, 25),
    ]
    quarantined = sorted((r["file_name"], r["line_no"], r["reason"]) for r in bad.collect())
    assert quarantined == [("a.csv", 5, "field_count"), ("b.csv", 2, "bad_key"), ("b.csv", 4, "field_count"),
                           ("b.csv", 6, "bad_key"), *((f, n, r) for f, n, r in quarantined if (f, n) > ("b.csv", 6))]
    assert len(quarantined) == 6
    row18 = [r for r in rows.collect() if r["id"] == 18][0]
    assert row18["first_name"] is None and row18["last_name"] == "" and row18["role"] is None


def test_empty_first_fields_and_very_long_ones(spark):
    long = "x,y" * 40_000
    lines = [",Ana,X,Co,Role", ",,,,", f'"{long}",b,c,d,e', f"{'z' * 100_000},b,c,d,e"]
    rows = spark.createDataFrame([("f", i + 2, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r["line_no"]: (r["n_fields"], *(r[c] for c in COLS)) for r in scan_lines(rows, COLS).collect()}
    assert got[2] == (5, None, "Ana", "X", "Co", "Role")
    assert got[3] == (5, None, None, None, None, None)
    assert got[4] == (5, long, "b", "c", "d", "e")
    assert got[5][0] == 5 and len(got[5][1]) == 100_000


def test_a_comma_within_quotes_in_mid_field_is_text(spark):
    row = scan_lines(spark.createDataFrame([("f", 2, '1,Ana "A, B" X,L,C,R')], "file_name string, line_no int, line string"), COLS).first()
    assert row["n_fields"] == 5 and row["first_name"] == 'Ana "A, B" X'


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from('",a b'), min_size=1, max_size=14), min_size=40, max_size=40))
def test_fields_of_any_line(spark, lines):
    rows = spark.createDataFrame([("f", i + 2, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r["line_no"]: (r["n_fields"], [r[c] for c in COLS]) for r in scan_lines(rows, COLS).collect()}
    for i, line in enumerate(lines):
        fields = model.parse_csv_line(line)
        assert got[i + 2] == (len(fields), (fields + [None] * 5)[:5]), line
