"""Collect, store, search and analyse forum posts with Apache Spark.

Collectors poll a forum's search API for keywords, called *topics*. Each search result is published as a *message* and
written to the *lake* as one row, an *observation*. Polls overlap, so a *post* usually has several observations.
"""

__version__ = "0.1.0"
