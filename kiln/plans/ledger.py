"""Fuel distributor ledger: money text to decimal amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.parse import parse_money
from kiln.session import read_table


def read_fuel_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with ``buy_rate`` and ``sell_rate`` as DECIMAL(12,2); bad money text is NULL."""
    ledger = read_table(spark, root, "fuel_ledger")
    return ledger.select(
        "district_id",
        "distributor",
        parse_money("buy_rate").alias("buy_rate"),
        parse_money("sell_rate").alias("sell_rate"),
        "volume_in",
        "volume_out",
        "year",
    )


def fuel_margins(spark: SparkSession, root: str) -> DataFrame:
    """What each distributor bought, sold and earned per year, with totals per distributor and for the whole ledger.

    Totals have a NULL ``year``, the last one a NULL ``distributor`` too.  Rates
    are prices per unit of volume.  Entries without both rates are counted in
    ``unpriced`` and have no part in the money.
    """
    priced = F.col("buy_rate").isNotNull() & F.col("sell_rate").isNotNull()
    bought = F.sum(F.when(priced, F.col("buy_rate") * F.col("volume_in")))
    sold = F.sum(F.when(priced, F.col("sell_rate") * F.col("volume_out")))
    return (
        read_fuel_ledger(spark, root)
        .rollup("distributor", "year")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~priced).alias("unpriced"),
            F.sum("volume_in").alias("volume_in"),
            F.sum("volume_out").alias("volume_out"),
            bought.cast("decimal(38,2)").alias("bought"),
            sold.cast("decimal(38,2)").alias("sold"),
            (sold - bought).cast("decimal(38,2)").alias("margin"),
        )
    )


_MONEY = r"""CASE WHEN regexp_full_match(trim({c}), '\$?([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)(\.[0-9]{{0,2}})?')
     THEN TRY_CAST(replace(replace(trim({c}), '$', ''), ',', '') AS DECIMAL(12,2)) END"""

READ_FUEL_LEDGER_SQL = f"""
SELECT district_id, distributor, {_MONEY.format(c="buy_rate")} AS buy_rate,
       {_MONEY.format(c="sell_rate")} AS sell_rate, volume_in, volume_out, year
FROM fuel_ledger
"""

FUEL_MARGINS_SQL = f"""
WITH ledger AS ({READ_FUEL_LEDGER_SQL}),
     priced AS (SELECT *, buy_rate IS NOT NULL AND sell_rate IS NOT NULL AS ok FROM ledger)
SELECT distributor, year, count(*) AS entries, count(*) FILTER (NOT ok) AS unpriced,
       CAST(sum(volume_in) AS BIGINT) AS volume_in, CAST(sum(volume_out) AS BIGINT) AS volume_out,
       sum(buy_rate * volume_in) FILTER (ok) AS bought, sum(sell_rate * volume_out) FILTER (ok) AS sold,
       sum(sell_rate * volume_out - buy_rate * volume_in) FILTER (ok) AS margin
FROM priced GROUP BY ROLLUP (distributor, year)
"""
