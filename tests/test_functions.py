import datetime as dt

from pyspark.sql import functions as F

from tripgrid.functions import ids, text, timeparse


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_slug_styles(spark):
    names = ["Café - Tour_2!", "-Top-", "東京"]
    assert col_values(spark, names, text.slug) == ["cafe-tour_2", "top", None]
    assert col_values(spark, names, text.slug_lake) == ["cafe-tour_2", "-top-", None]
    assert col_values(spark, names, text.slug_unicode) == ["café---tour-2", "top", "東京"]


def test_slug_cut_drops_trailing_hyphen(spark):
    name = "a" * 149 + " b"
    assert col_values(spark, [name], text.slug) == ["a" * 149]


def test_void_and_strip(spark):
    assert col_values(spark, [None, "  ", "\tx \n", "y"], text.void) == ["void", "void", "x", "y"]


def test_number_text(spark):
    values = [170.0, 170.5, 254.05, None, 12345678.5, 1e7]
    got = col_values(spark, values, lambda c: text.number_text(c, False), "double")
    assert got == ["170", "170.5", "254.05", "void", "12345678.5", "10000000"]
    kept = col_values(spark, [170.0, 254.05], lambda c: text.number_text(c, True), "double")
    assert kept == ["170.0", "254.05"]


def test_url_component_matches_python_quote(spark):
    from urllib.parse import quote
    samples = ["a b*c~d", "café/ü+x", "x_y.z-1"]
    got = col_values(spark, samples, text.url_component)
    assert got == [quote(s, safe="") for s in samples]


def test_xml_escape(spark):
    assert col_values(spark, ["a&b<c>\"d'"], text.xml_escape) == ["a&amp;b&lt;c&gt;\"d'"]


def test_uuid5_matches_python(spark):
    import uuid
    ns = uuid.UUID(ids.POINT_NAMESPACE)
    samples = ["PR1", "PR0000000042", "ünï"]
    assert col_values(spark, samples, ids.uuid5) == [str(uuid.uuid5(ns, s)) for s in samples]
    assert col_values(spark, ["PR1"], ids.uuid5) == ["d8b6a673-e336-552e-92c3-9e9705e5eb6f"]


def test_location_id_shape_and_distinct(spark):
    samples = [f"PR{n:010d}" for n in range(0, 5000, 7)] + ["odd-id", "PR1"]
    got = col_values(spark, samples, ids.location_id)
    assert all(g.startswith("LC") and len(g) == 12 and g[2:].isalnum() and g[2:].upper() == g[2:] for g in got)
    assert len(set(got)) == len(got)


def test_iso_times(spark):
    cases = {
        "2026-01-14T10:00:00": dt.datetime(2026, 1, 14, 10, 0, 0),
        "2026-01-14": dt.datetime(2026, 1, 14),
        "20260114": dt.datetime(2026, 1, 14),
        "2026-01-14 10:30": dt.datetime(2026, 1, 14, 10, 30),
        "2026-01-14T10:00:00.5Z": dt.datetime(2026, 1, 14, 10, 0, 0, 500000),
        "2026-01-14T10:00:00+02:00": dt.datetime(2026, 1, 14, 8, 0, 0),
        "2026-01-14T10": dt.datetime(2026, 1, 14, 10),
        "junk": None, "": None, "2026-02-30T10:00:00": None, " 2026-01-14": None,
        "2026-01-14T24:00:00": None, "2026": None, None: None,
    }
    got = col_values(spark, list(cases), timeparse.parse_iso_time)
    assert got == list(cases.values())


def test_stay_dates(spark):
    urls = [
        "https://x/t?start_date=2026-02-30&end_date=2026-03-02",
        "https://x/t?restart_date=2026-01-01&start_date=2026-1-5",
        "https://x/t?start_date=&start_date=2026%2D01%2D07#frag",
        "https://x/t?end_date=2026-01-09",
        "https://x/t",
        None,
    ]
    start = col_values(spark, urls, lambda c: timeparse.stay_date(c, "start_date"))
    end = col_values(spark, urls, lambda c: timeparse.stay_date(c, "end_date"))
    assert start == [None, dt.date(2026, 1, 5), dt.date(2026, 1, 7), None, None, None]
    assert end == [dt.date(2026, 3, 2), None, None, dt.date(2026, 1, 9), None, None]


def test_plain_numbers(spark):
    """Every double keeps its exact shortest digits."""
    texts = {0.0005: "0.0005", 52.37021570000001: "52.37021570000001", 1e-13: "0.0000000000001", 1e15: "1000000000000000",
             12345678.5: "12345678.5", -2.5e-7: "-0.00000025", 170.0: "170", 100.0: "100", 0.0: "0", 1.5e22: "15000000000000000000000"}
    df = spark.createDataFrame([(x,) for x in texts], "x double")
    assert [r[0] for r in df.select(text.plain_decimal(F.col("x"))).collect()] == list(texts.values())
    assert df.where("x = 1e15").select(text.number_text(F.col("x"), True)).first()[0] == "1000000000000000.0"


def test_iso_time_edges(spark):
    df = spark.createDataFrame([("2026-01-14\n",), ("2026-01-14T20:00:00+19:00",), ("2026-01-14T20:00:00-19:30",)], "t string")
    got = [r[0] for r in df.select(timeparse.parse_iso_time(F.col("t")).cast("string")).collect()]
    assert got == [None, "2026-01-14 01:00:00", "2026-01-15 15:30:00"]
