"""Jobs: plans that read landed tables, run operators and write outputs.

Each job is a function ``job(spark, root, ...)`` over the tables under
``root``; parameters default to :mod:`tradewind.settings`.
"""
