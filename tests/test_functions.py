"""Column helpers: exact rounded rates, case- and accent-blind matching, bands."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.functions import bands, exact, text


def half_away(q: Fraction, digits: int) -> Decimal:
    scaled = q * 10**digits
    mag = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    v = mag if scaled >= 0 else -mag
    return Decimal(v).scaleb(-digits)


pairs = st.lists(
    st.tuples(st.integers(-10**5, 10**5), st.integers(-10**6, 10**6)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_percent_and_fraction_are_exact(spark, rows):
    df = spark.createDataFrame(rows, "k long, n long")
    got = df.select(
        "k", "n", exact.percent(F.col("k"), F.col("n")).alias("p"), exact.fraction(F.col("k"), F.col("n")).alias("f")
    ).collect()
    for r in got:
        if r["n"] == 0:
            assert r["p"] is None and r["f"] is None
            continue
        q = Fraction(r["k"], r["n"])
        want_p = half_away(100 * q, 2)
        want_f = half_away(q, 4)
        assert r["p"] == want_p
        assert r["f"] == want_f


def test_rounding_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 200000), (-5, 200000), (2, 3)], "k long, n long")
    got = [r[0] for r in df.select(exact.fraction(F.col("k"), F.col("n"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), Decimal("0.00"), Decimal("0.67")]
    got4 = [r[0] for r in df.select(exact.fraction(F.col("k"), F.col("n"), 4)).collect()]
    assert got4[2] == Decimal("0.0000") and got4[0] == Decimal("0.1250")
    # 5 / 200000 = 0.000025 is a tie at five decimals
    got5 = [r[0] for r in df.select(exact.rounded_quotient(F.col("k"), F.col("n"), 5)).collect()]
    assert got5[2] == Decimal("0.00003") and got5[3] == Decimal("-0.00003")


def test_fraction_difference_uses_unrounded_rates(spark):
    # 1/3 - 1/6 = 1/6 = 0.16667 -> 0.1667, while rounded rates would give 0.3333 - 0.1667 = 0.1666
    df = spark.createDataFrame([(1, 3, 1, 6), (0, 0, 1, 2)], "k1 long, n1 long, k2 long, n2 long")
    got = [r[0] for r in df.select(exact.fraction_difference(*[F.col(c) for c in ("k1", "n1", "k2", "n2")])).collect()]
    assert got == [Decimal("0.1667"), None]


def test_money_mean_and_percent(spark):
    df = spark.createDataFrame(
        [(Decimal("10.01"), 2, Decimal("1.00"), Decimal("3.00")), (Decimal("-0.05"), 2, Decimal("-1"), Decimal("0"))],
        "total decimal(38,2), n long, part decimal(38,2), whole decimal(38,2)",
    )
    got = df.select(exact.money_mean(F.col("total"), F.col("n")), exact.money_percent(F.col("part"), F.col("whole"))).collect()
    assert got[0][0] == Decimal("5.01") and got[0][1] == Decimal("33.33")
    assert got[1][0] == Decimal("-0.03") and got[1][1] is None


def test_matching_ignores_case_and_accents_not_spaces(spark):
    values = ["Yes", "yes", "YES", "Yés", "Yes ", " Yes", "No", "nó", None, "Y"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(text.flag("c", "Yes", ["Yes", "No"])).collect()]
    assert got == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]


def test_canonical_spelling_and_idempotence(spark):
    values = ["fiber OPTIC", "FÍBER optic", "DSL ", "dsl", "No", "Cable", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, InternetService string")
    once = text.normalize(df, ["InternetService"], {"InternetService": ["DSL", "Fiber optic", "No"]})
    twice = text.normalize(once, ["InternetService"], {"InternetService": ["DSL", "Fiber optic", "No"]})
    got = [r[1] for r in once.orderBy("id").collect()]
    assert got == ["Fiber optic", "Fiber optic", "DSL ", "DSL", "No", "Cable", None]
    assert once.orderBy("id").collect() == twice.orderBy("id").collect()


def test_domains_from_catalogue_keep_position_order(spark):
    kv = spark.createDataFrame(
        [("Churn", "No", 2), ("Churn", "Yes", 1), ("Churn", "Yes", 1), ("gender", "Male", 2), ("gender", "Female", 1)],
        "column_name string, value string, position int",
    )
    assert text.domains_from_table(kv) == {"Churn": ["Yes", "No"], "gender": ["Female", "Male"]}


def test_bands_first_matching_cut_wins_and_null_takes_last(spark):
    df = spark.createDataFrame(
        [(Decimal(v) if v is not None else None,) for v in ["29.99", "30.00", "59.99", "60", "89.99", "90", "-5", None]],
        "m decimal(7,2)",
    )
    got = [r[0] for r in df.select(bands.PRICE_BANDS.column("m")).collect()]
    assert got == ["<30", "30–59", "30–59", "60–89", "60–89", "90+", "<30", "90+"]
    t = spark.createDataFrame([(v,) for v in [0, 1, 2, 5, 6, 11, 12, 23, 24, 47, 48, 72, None]], "t int")
    got = [r[0] for r in t.select(bands.TENURE_BANDS.column("t")).collect()]
    assert got == ["0–1", "0–1", "2–5", "2–5", "6–11", "6–11", "12–23", "12–23", "24–47", "24–47", "48+", "48+", "48+"]
    tiers = bands.tenure_tiers(12, 24)
    got = [r[0] for r in t.select(tiers.column("t")).collect()]
    assert got[:3] == ["low_tenure"] * 3 and got[6] == "low_tenure" and got[7] == "medium_tenure"
    assert got[-1] == "high_tenure"
