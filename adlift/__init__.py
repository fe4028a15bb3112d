"""adlift: retail-media measurement on Spark.

Builds a star schema from raw shopper, product, campaign and purchase
extracts, credits revenue to ad campaigns, compares ad-exposed with organic
purchases, and trains classifiers that predict ad exposure. Every operator
is a plain function from DataFrames to a DataFrame; the caller owns the
SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
