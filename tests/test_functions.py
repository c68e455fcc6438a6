from datetime import datetime
from decimal import Decimal

import pandas as pd
from pyspark.sql.functions import col

from tallyhouse.functions import bitsets, dates, money, text
from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.literals import timestamp_ntz_literal
from tests.properties import assert_equal_shares
from tests.support import rows_of, session


def values(spark, schema: str, rows: list, expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_half_cents_round_away_from_zero(spark):
    rows = [(units, Decimal("0.05"), Decimal("0.10")) for units in (1, -1, None)]
    schema = "units int, price decimal(12,2), off decimal(3,2)"
    totals = values(spark, schema, rows, money.line_total("units", "price", "off"))
    assert totals == [Decimal("0.05"), Decimal("-0.05"), None]


def test_profit_margin_with_zero_revenue(spark):
    rows = [(1, 4), (0, 0), (-5, 0), (5, 0)]
    margins = values(spark, "p int, r int", rows, money.profit_margin("p", "r"))
    assert margins == [25.0, 0.0, float("-inf"), float("inf")]


def test_normalises_emails_and_phones(spark):
    # Synthetic contact details.
    emails = [(" Ann@X.test ",), ("É@x.test\t",), ("nobody",), (None,)]
    phones = [("+999 (55) 5-01",), ("123456",), ("١٢٣٤٥٦٧",)]
    normalised_emails = values(spark, "v string", emails, text.normalise_email("v"))
    assert normalised_emails == ["ann@x.test", "É@x.test\t", None, None]
    assert values(spark, "v string", phones, text.normalise_phone("v")) == [
        "99955501",
        None,
        None,
    ]


def test_hour_truncation_and_durations_ignore_dst(spark):
    in_dst_gap = timestamp_ntz_literal(datetime(2026, 3, 8, 2, 30))
    after_dst_gap = timestamp_ntz_literal(datetime(2026, 3, 8, 4, 0, 0, 1))
    new_york_session = session(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    df = new_york_session.range(1).withColumn("at", in_dst_gap)
    df = df.select(
        dates.truncate_to_hour("at"), dates.seconds_between(col("at"), after_dst_gap)
    )
    assert df.first() == (datetime(2026, 3, 8, 2), Decimal("5400.000001"))


def test_bitsets_count_distinct_ids_exactly(spark):
    ids = [0, 0, 1, 63, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    blocks = (
        spark.createDataFrame([(value,) for value in ids], "id long")
        .groupBy(bitsets.id_block("id"))
        .agg(bitsets.id_bitset_agg("id").alias("seen"))
    )
    assert blocks.agg(bitsets.count_ids("seen")).first()[0] == len(set(ids))


def test_random_values_with_different_tags_or_seeds_are_independent(spark):
    first_rng = DeterministicRandom(1, "t", "id")
    second_rng = DeterministicRandom(2, "t", "id")
    random_cols = [
        first_rng.below("x", 4),
        first_rng.below("y", 4),
        second_rng.below("x", 4),
    ]
    outcomes = [(a, b, c) for a in range(4) for b in range(4) for c in range(4)]
    assert_equal_shares(rows_of(spark.range(20_000).select(random_cols)), outcomes)
