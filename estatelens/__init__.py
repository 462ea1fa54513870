"""estatelens: property-listing analytics on Spark.

Cleans raw listing drops into a typed table, publishes market reports,
profiles the modelling data, builds model features, trains and tunes
price regressors with MLlib and scores whole tables of pricing requests.
Every step is a DataFrame transformation, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["schema"]
