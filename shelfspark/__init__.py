"""Category management for marketplaces on Apache Spark: assortment, pricing and promotion decisions."""

__version__ = "0.1.0"
