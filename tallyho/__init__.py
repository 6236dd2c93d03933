"""tallyho: batch and streaming analytics over raw text lines, fixed-width weather
records and tab-separated incident exports, written as Spark DataFrame plans.

Every query is a function from DataFrames (or a folder of tables) to a DataFrame.
Most return their plan unevaluated; the sinks under :mod:`tallyho.sinks` and the
job entry points in :mod:`tallyho.jobs` write it. The iterative queries (nearest
site, proximity clusters, k-means hot spots, the language model) and the size
checks before a broadcast run Spark jobs while their plan is built, and read
or write only small summaries or checkpointed tables.
"""

__version__ = "0.1.0"
