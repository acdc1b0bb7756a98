"""orderlens: DataFrame-in, DataFrame-out analytics for an online retailer's
orders, deliveries, clickstream and collected web data, built on Spark SQL,
Structured Streaming and Spark ML."""

__version__ = "0.1.0"
