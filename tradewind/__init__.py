"""tradewind: market price analytics and alerting on Apache Spark.

The library turns landed order books, daily price history and subscription
data into watchlists, price quotes, trailing baselines, buy signals and alert
outboxes, for every region and item at once, in batch or as Structured
Streaming jobs.
"""

__version__ = "0.1.0"
