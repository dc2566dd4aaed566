"""Customer analytics on Spark.

Clickstream and support events are landed from a message stream, folded into
lifetime customer profiles, summarised per user and day, matched against
rule-based segments and used to train a product recommender. Every operator is
a function from DataFrames to DataFrames, so Catalyst sees whole plans and the
work runs wherever the session runs.
"""

__version__ = "0.1.0"
