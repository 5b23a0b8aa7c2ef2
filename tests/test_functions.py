from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions.bands import age_band, chronic_band
from carelake.functions.dates import iso_date
from carelake.functions.risk import risk_bucket
from carelake.functions.rounding import ratio_half_even, ratio_half_up


def _col(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_age_band_edges(spark):
    ages = [16, 17, 34, 35, 49, 50, 64, 65, 120, 121, None]
    expected = ["Unknown", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+", "65+", "Unknown", "Unknown"]
    assert _col(spark, ages, "int", age_band) == expected


def test_chronic_band_edges(spark):
    counts = [-2, -1, 1, 2, 3, 4, 99, 100, None]
    expected = ["Unknown", "0-1", "0-1", "2-3", "2-3", "4+", "4+", "Unknown", "Unknown"]
    assert _col(spark, counts, "int", chronic_band) == expected


def test_mart_and_sql_rounding_differ_on_a_half(spark):
    # Made-up totals chosen to land exactly on a half cent.
    # Mean of two amounts totalling 29068.25: halves to even in marts, away from zero in SQL.
    df = spark.createDataFrame([(Decimal("29068.25"), 2)], "s decimal(22,2), n bigint")
    even, up = df.select(ratio_half_even(F.col("s"), F.col("n")), ratio_half_up(F.col("s"), F.col("n"))).first()
    assert even == 14534.12 and up == 14534.13


def test_negative_half_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.05"), 2)], "s decimal(22,2), n bigint")
    even, up = df.select(ratio_half_even(F.col("s"), F.col("n")), ratio_half_up(F.col("s"), F.col("n"))).first()
    assert even == -0.02 and up == -0.03


def test_iso_date_is_strict(spark):
    texts = ["2024-01-05", "2024-1-5", "2024-02-30", "13/01/2024", "20230704", "", "N/A", None, " 2024-01-05"]
    got = _col(spark, texts, "string", iso_date)
    assert str(got[0]) == "2024-01-05"
    assert got[1:] == [None] * 8


def test_risk_bucket_edges(spark):
    probs = [0.29996, 0.3, 0.59996, 0.6]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(probs)], "i int, p double")
    rows = df.orderBy("i").select(F.bround("p", 4), risk_bucket(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [(0.3, "low"), (0.3, "medium"), (0.6, "medium"), (0.6, "high")]


def test_rounding_matches_decimal_arithmetic(spark):
    # Made-up sums and row counts; a third are built to land exactly on a half cent.
    import decimal
    import random
    rng = random.Random(20)
    rows = []
    for i in range(3000):
        den = rng.choice([1, 2, 3, 4, 7, 8, 16, 40, 200, 999, 12345])
        num = rng.randint(-10**7, 10**7)
        if i % 3 == 0:
            num = den * rng.randint(-5000, 5000) + den // 2 if den % 2 == 0 else num  # lands on a half cent
        rows.append((i, decimal.Decimal(num) / 100, den))
    df = spark.createDataFrame(rows, "i int, s decimal(22,2), n bigint")
    got = {r[0]: (r[1], r[2]) for r in df.select("i", ratio_half_even(F.col("s"), F.col("n")),
                                                  ratio_half_up(F.col("s"), F.col("n"))).collect()}
    q = decimal.Decimal("0.01")
    for i, s, n in rows:
        with decimal.localcontext() as ctx:
            ctx.prec = 60
            exact = decimal.Decimal(s) / decimal.Decimal(n)
            even = float(exact.quantize(q, rounding=decimal.ROUND_HALF_EVEN))
            up = float(exact.quantize(q, rounding=decimal.ROUND_HALF_UP))
        assert got[i] == (even, up), (s, n)
