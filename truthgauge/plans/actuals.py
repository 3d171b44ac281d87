"""Ground-truth prices: the wide monthly sheet to validated long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.months import sheet_month
from ..functions.text import plain_decimal
from ..operators.keys import latest_per_key
from ..sources.tables import read_table
from .prices import HIGH_PRICE, LOW_PRICE

# Sheet columns that become stored areas, with their area names.
AREA_COLUMNS = {"los_angeles": "Los Angeles", "ca": "CA", "san_diego": "San Diego"}
MONTH_COLUMNS = ("mon_yr", "date_ym")


def read_actuals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered CSV sheet with a header, every value as text, and name
    columns as the stored sheet does (lower case, dots dropped, spaces as '_')."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    renamed = {c: c.strip().lower().replace(".", "").replace(" ", "_").replace("-", "_") for c in df.columns}
    # The month columns: 'Mon-Yr' labels and the 'Date' column in YYYY-MM.
    renamed = {c: ("date_ym" if n == "date" else n) for c, n in renamed.items()}
    return df.withColumnsRenamed(renamed)


def long_actuals(wide: DataFrame, area_columns: dict[str, str] = AREA_COLUMNS) -> DataFrame:
    """One row per sheet row and mapped area; mapped columns that are absent are skipped."""
    present = [c for c in area_columns if c in wide.columns]
    month = sheet_month(F.col("date_ym"), F.col("mon_yr"))
    cells = F.array(*[F.struct(F.lit(area_columns[c]).alias("area"), F.col(c).alias("raw"))
                      for c in present])
    return wide.select(month.alias("month"), F.inline(cells))


def select_area(wide: DataFrame, column: str) -> DataFrame:
    """One region column of the sheet as (month, actual_price_usd)."""
    return wide.select(sheet_month(F.col("date_ym"), F.col("mon_yr")).alias("month"),
                       plain_decimal(F.col(column)).alias("actual_price_usd"))


def validated_actuals(wide: DataFrame, area_columns: dict[str, str] = AREA_COLUMNS,
                      observation: Observation | None = None) -> DataFrame:
    """Validated monthly actuals: month and price readable, price within range,
    one row per (month, area) keeping the higher price.

    With an ``Observation`` the rows before and after validation are counted as
    the rows flow (no extra pass).
    """
    rows = long_actuals(wide, area_columns).withColumn("_price", plain_decimal(F.col("raw")))
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows_before"),
                            F.count_if(F.col("month").isNotNull() & F.col("_price").isNotNull()
                                       & F.col("_price").between(LOW_PRICE, HIGH_PRICE)).alias("rows_after"))
    kept = rows.filter(F.col("month").isNotNull() & F.col("_price").isNotNull()) \
               .filter(F.col("_price").between(LOW_PRICE, HIGH_PRICE))
    g = kept.groupBy("month", "area").agg(F.max("_price").alias("_p"))
    return g.select("month", "area", F.col("_p").cast("decimal(12,2)").alias("actual_price_usd"))


def stored_actuals(validated: DataFrame, loaded_at: F.Column | None = None,
                   data_source: str = "sheet") -> DataFrame:
    """Rows of the stored actuals table: a new id (1..n in month, area order) and load time."""
    from ..operators.ordering import global_position
    pos = global_position(validated, ["month", "area"], "_p")
    return pos.select((F.col("_p") + 1).cast("bigint").alias("id"), "month", "area", "actual_price_usd",
                      F.lit(data_source).alias("data_source"),
                      (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"))


def profile(wide: DataFrame) -> DataFrame:
    """Per region column: sheet rows, NULL cells, unreadable cells, readable minimum
    and maximum, and readable values outside the price range."""
    regions = [c for c in wide.columns if c not in MONTH_COLUMNS]
    long = wide.unpivot([], regions, "region", "raw")
    v = plain_decimal(F.col("raw"))
    long = long.withColumn("_v", v)
    g = long.groupBy("region").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("raw").isNull()).alias("null_values"),
        F.count_if(F.col("raw").isNotNull() & F.col("_v").isNull()).alias("unreadable"),
        F.min("_v").alias("min_price"), F.max("_v").alias("max_price"),
        F.count_if((F.col("_v") < LOW_PRICE) | (F.col("_v") > HIGH_PRICE)).alias("out_of_range"))
    return g.select("region", *[F.col(c).cast("bigint") for c in ("months", "null_values", "unreadable")],
                    "min_price", "max_price", F.col("out_of_range").cast("bigint"))


def revisions(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """What replacing the ``stored`` actuals by the ``validated`` ones would change: one
    row per (month, area) that is added, removed or revised, none for equal prices. Of
    stored rows with the same month and area the one loaded last counts."""
    old = latest_per_key(stored.select("month", "area", "loaded_at", "id", F.col("actual_price_usd").alias("old_price_usd")),
                         ["month", "area"], ["loaded_at", "id"]).drop("loaded_at", "id")
    new = validated.select("month", "area", F.col("actual_price_usd").alias("new_price_usd"))
    before, after = F.col("old_price_usd"), F.col("new_price_usd")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("revised")
    return old.join(new, ["month", "area"], "full").filter(~before.eqNullSafe(after)).select(
        "month", "area", change.alias("change"), "old_price_usd", "new_price_usd",
        (after - before).cast("decimal(13,2)").alias("difference"))


def actuals_revisions(spark: SparkSession, base: str) -> DataFrame:
    return revisions(validated_actuals(read_table(spark, base, "actuals_wide")), read_table(spark, base, "actual_prices"))


def profile_actuals(spark: SparkSession, base: str) -> DataFrame:
    return profile(read_table(spark, base, "actuals_wide"))
