"""Regressions on car listings: wheel base from size, and the four-door label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.parse import parse_double
from kiln.operators import ml
from kiln.operators.relational import binary_label, column_types
from kiln.session import read_table
from kiln.sources import files

FEATURES = ["length", "width", "height"]

#: Columns of a listings file, in order.
LISTING_SCHEMA = (
    "car_id BIGINT, symboling INT, normalized_losses STRING, make STRING, fuel_type STRING, aspiration STRING, "
    "num_of_doors STRING, body_style STRING, drive_wheels STRING, engine_location STRING, wheel_base DOUBLE, "
    "length DOUBLE, width DOUBLE, height DOUBLE, curb_weight INT, engine_type STRING, num_of_cylinders STRING, "
    "engine_size INT, fuel_system STRING, bore STRING, stroke STRING, compression_ratio DOUBLE, horsepower STRING, "
    "peak_rpm STRING, city_mpg INT, highway_mpg INT, price STRING"
)
#: Measures that are delivered as text, with marks such as ``?`` where they are unknown.
TEXT_MEASURES = ["normalized_losses", "bore", "stroke", "horsepower", "peak_rpm", "price"]


def load_listings(spark: SparkSession, path: str) -> DataFrame:
    """Car listings from CSV files with a header, typed for models; unknown measures are NULL."""
    cars = files.read_csv_exact(spark, path, LISTING_SCHEMA)
    return cars.withColumns({name: parse_double(name) for name in TEXT_MEASURES})


def listing_types(spark: SparkSession, path: str) -> DataFrame:
    """The type found for each column of CSV listings with a header, and how often it holds ``?``.

    Types come from all listings: whole numbers, decimal numbers or, where any
    value is neither, text.  A file of another vintage thus shows at once which
    columns need cleaning before a model can use them.
    """
    return column_types(files.read_csv_inferred(spark, path))


def _cars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cars").select("car_id", "wheel_base", "num_of_doors", *FEATURES)


def _linear(spark: SparkSession, root: str):
    cars = _cars(spark, root)
    return cars, ml.elastic_net_regression(cars, "wheel_base", FEATURES)


def car_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net fit of wheel base on length, width and height: ``term, coefficient``."""
    _, model = _linear(spark, root)
    return ml.coefficient_rows(model, FEATURES)


def car_regression_summary(spark: SparkSession, root: str) -> DataFrame:
    """Training RMSE, r squared, iterations and final objective of the wheel-base fit."""
    cars, model = _linear(spark, root)
    return ml.regression_summary(model, cars, "wheel_base", FEATURES)


def car_regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Wheel base minus the fitted value, per car."""
    cars, model = _linear(spark, root)
    return ml.regression_residuals(model, cars, "wheel_base", FEATURES, keep=["car_id"])


#: Numbers and choices of a listing that its price may depend on.
PRICE_MEASURES = [
    "symboling", "wheel_base", "length", "width", "height", "curb_weight", "engine_size", "compression_ratio", "city_mpg",
    "highway_mpg", "normalized_losses", "bore", "stroke", "horsepower", "peak_rpm",
]


def car_price_estimates(spark: SparkSession, root: str) -> DataFrame:
    """A fair price for every listing, to fill in missing prices and to spot odd ones.

    A regression learns from the listings with a known price, apart from about
    15% that are held out to judge it; which ones depends on their ``car_id``
    alone.  Unknown measures count as the mean of the training listings.
    """
    cars = read_table(spark, root, "cars")
    price = parse_double("price")
    measures = [F.coalesce(parse_double(F.col(name).cast("string")), F.col(name).try_cast("double")) for name in PRICE_MEASURES]
    cars = cars.select("car_id", price.alias("price"), *[m.alias(name) for m, name in zip(measures, PRICE_MEASURES, strict=True)])
    cars = cars.withColumn("held_out", F.col("price").isNotNull() & (ml.hash_fraction("car_id", 11) < 0.15))
    training = F.col("price").isNotNull() & ~F.col("held_out")
    estimates = ml.filled_regression(cars, "price", training, PRICE_MEASURES)
    return estimates.select("car_id", "price", "held_out", "estimate")


def _four_door(spark: SparkSession, root: str) -> DataFrame:
    return binary_label(_cars(spark, root), "num_of_doors", "four", out="label")


def car_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net binomial logistic fit of the four-door label."""
    model = ml.logistic_regression(_four_door(spark, root), "label", FEATURES, family="binomial")
    return ml.coefficient_rows(model, FEATURES)


def car_multinomial_regression(spark: SparkSession, root: str) -> DataFrame:
    """Softmax fit of the four-door label: coefficient matrix and intercepts per class."""
    model = ml.logistic_regression(_four_door(spark, root), "label", FEATURES, family="multinomial")
    return ml.multinomial_coefficient_rows(model, FEATURES)
