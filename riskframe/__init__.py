"""Credit-risk analytics on Spark, from raw loan tables to default models and risk tiers."""

__version__ = "0.1.0"
