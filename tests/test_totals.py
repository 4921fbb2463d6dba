import math
import os
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from tradelens.functions import jvm_double_text
from tradelens.plans.totals import (
    export_weight_totals,
    invalid_totals_lines,
    parse_totals_lines,
    read_weight_totals,
    top_commodity_from_totals,
)
from tests.golden import lines_frame

JVM_TEXT = [
    (500.0, "500.0"),
    (1234.5, "1234.5"),
    (1.0e7, "1.0E7"),
    (9999999.0, "9999999.0"),
    (0.001, "0.001"),
    (0.0009, "9.0E-4"),
    (1.2345e-4, "1.2345E-4"),
    (1.3512049e7, "1.3512049E7"),
    (2.82879384806159e17, "2.82879384806159E17"),
    (1.0e23, "1.0E23"),
    (5e-324, "4.9E-324"),
    (0.0, "0.0"),
    (float("nan"), "NaN"),
    (float("inf"), "Infinity"),
    (-2.5, "-2.5"),
]


def plain_text(x):
    """The JVM's layout of ``repr``, which gives the shortest digits."""
    a = abs(x)
    if a == 0.0 or math.isnan(x) or math.isinf(x):
        return {"0.0": "0.0", "-0.0": "-0.0", "nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(x)]
    _, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    digits = "".join(map(str, digits))
    power = exponent + len(digits) - 1
    sign = "-" if x < 0 else ""
    if 1e-3 <= a < 1e7:
        text = format(Decimal(repr(a)).normalize(), "f")
        return sign + text + ("" if "." in text else ".0")
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{power}"


def test_jvm_double_text(spark):
    rng = random.Random(9)
    values = [rng.uniform(0, 10) * 10.0 ** rng.randrange(-12, 25) for _ in range(20_000)]
    values += [round(v, 2) for v in values] + [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(20_000)]
    texts = dict(JVM_TEXT) | {v: plain_text(v) for v in values if 1e-300 < abs(v) < 2**63}
    df = spark.createDataFrame([*texts.items(), (None, None)], "x double, want string").select("want", jvm_double_text(F.col("x")).alias("got"))
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
    wrong = df.where(~F.col("want").eqNullSafe(F.col("got")))
    assert wrong.take(5) == []
    # Beyond the range of a long, two texts of the same length may read back.
    large = {v: len(plain_text(v)) for v in values if 2**63 <= abs(v) < math.inf}
    df = spark.createDataFrame([*large.items()], "x double, size int").withColumn("got", jvm_double_text(F.col("x")))
    assert df.where("cast(got as double) <> x or length(got) <> size").take(5) == []


def test_round_trip_is_exact_and_rejects_tabs(spark, run_dir):
    # Made-up totals, including one commodity with a tab and awkward doubles.
    totals = spark.createDataFrame(
        [
            ("Tea", "Export", 500.0),
            ("Coffee", "Export", 0.1 + 0.2),
            ("Big", "Import", 1.0e23),
            ("Tiny", "Import", 5e-324),
            ("", "Import", 0.0),
            ("Odd", "Re-Export", float("nan")),
            ("Huge", "Re-Export", float("inf")),
            ("Tab\there", "Export", 7.0),
        ],
        "commodity string, flow string, total_weight_kg double",
    )
    path = os.path.join(run_dir, "stage")
    rejected = export_weight_totals(totals, path)
    assert [r.commodity for r in rejected.collect()] == ["Tab\there"]
    back, invalid = read_weight_totals(spark, path)
    assert invalid.count() == 0
    got = {(r.commodity, r.flow): r.total_weight_kg for r in back.collect()}
    want = {(r.commodity, r.flow): r.total_weight_kg for r in totals.collect() if "\t" not in r.commodity}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert struct.pack(">d", got[k]) == struct.pack(">d", v) or (math.isnan(v) and math.isnan(got[k]))


def test_read_totals_validity(spark):
    # Made-up stage lines: valid, truncated, tab in commodity, extra field, odd spellings.
    lines = lines_frame(
        spark,
        [
            "Tea\tExport\t500.0",
            "Tea\tExport\t",
            "Te\ta\tExport\t5.0",
            "Tea\tImport\t1.3512049E7\textra",
            "\tImport\t7",
            "Milk\tExport\tNaN",
            "Salt\tExport\t 12d ",
            "Tea\tExport",
        ],
    )
    parsed = sorted(tuple(r)[2:] for r in parse_totals_lines(lines).collect())
    assert parsed[0] == ("", "Import", 7.0)
    assert ("Tea", "Import", 1.3512049e7) in parsed and ("Salt", "Export", 12.0) in parsed
    assert len(parsed) == 5
    bad = sorted(r.line_no for r in invalid_totals_lines(lines).collect())
    assert bad == [2, 3, 8]
    top = dict(tuple(r) for r in top_commodity_from_totals(parse_totals_lines(lines)).collect())
    # NaN ranks below every number; each line competes on its own.
    assert top == {"Export": "Tea", "Import": "Tea"}
