"""Landed exchange responses decoded into candle rows.

A good response body is a JSON array of ``[epoch, low, high, open, close,
base volume]`` arrays. Bodies are parsed with ``from_json`` on executors;
anything that is not an array (error objects, cut-off text) yields no rows,
and entries that are neither JSON numbers nor strings holding plain decimal
literals are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.decimals import round_exact
from barforge.functions.numeric import finite_or_null, parse_number
from barforge.functions.timefmt import epoch_date_text, epoch_time_text

#: Entry positions inside one candle array.
PAYLOAD_FIELDS = ["epoch", "low", "high", "open", "close", "base_volume"]

DECODED_COLUMNS = [
    "response_id",
    "position",
    "symbol",
    "unix",
    "open",
    "high",
    "low",
    "close",
    "base_volume",
    "quote_volume",
    "date",
    "time",
]


def unique_responses(payloads: DataFrame) -> DataFrame:
    """One row per ``response_id`` (double deliveries are exact copies)."""
    return payloads.dropDuplicates(["response_id"])


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per candle array in each distinct response, with notional and UTC date/time.

    A body that is not one valid JSON array from end to end gives no rows, and
    neither does an element that is no array, such as a string that looks like one.
    """
    # Inside an outer array, text after the body's own end makes the whole invalid.
    whole = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    texts, values = (F.from_json(whole, f"array<array<{kind}>>") for kind in ("string", "variant"))
    elems = F.when(F.size(texts) == 1, F.arrays_zip(F.get(texts, F.lit(0)).alias("text"), F.get(values, F.lit(0)).alias("value")))
    exploded = unique_responses(payloads).select(
        "response_id", "symbol", "arrival", F.posexplode(elems).alias("_pos", "_both")
    )
    exploded = exploded.select("*", F.col("_both")["text"].alias("_elem"), F.col("_both")["value"].alias("_value"))
    arrays = exploded.where(F.schema_of_variant("_value").startswith("ARRAY")).withColumn(
        "_e", F.from_json(F.col("_elem"), "array<string>")
    ).where(F.col("_e").isNotNull())
    num = {name: parse_number(F.get(F.col("_e"), i)) for i, name in enumerate(PAYLOAD_FIELDS)}
    epoch = num["epoch"]
    unix = F.when(
        (epoch == F.floor(epoch)) & (F.abs(epoch) < 9.0e18), epoch.cast("long")
    )
    decoded = arrays.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "symbol",
        "arrival",
        unix.alias("unix"),
        num["open"].alias("open"),
        num["high"].alias("high"),
        num["low"].alias("low"),
        num["close"].alias("close"),
        num["base_volume"].alias("base_volume"),
    )
    notional = round_exact(finite_or_null(F.col("close") * F.col("base_volume")), 2)
    return decoded.select(
        *DECODED_COLUMNS[:9],
        notional.alias("quote_volume"),
        epoch_date_text(F.col("unix")).alias("date"),
        epoch_time_text(F.col("unix")).alias("time"),
        "arrival",
    )


def finite_candles(decoded: DataFrame) -> DataFrame:
    """Decoded candles whose epoch and four prices are all present (volumes unchecked)."""
    ok = F.col("unix").isNotNull()
    for c in ("open", "high", "low", "close"):
        ok = ok & F.col(c).isNotNull()
    return decoded.where(ok)
