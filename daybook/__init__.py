"""daybook: a Spark-native loader and analytics library for daily app and web event feeds.

The library lands paged feed responses as raw JSON envelopes, turns them into one typed
22-column event table, loads that table day by day so reruns and backfills are safe,
gates every load with data-quality checks, and links each user's events into a
previous/next chain.  Everything runs as DataFrame plans; see README.md.
"""

__version__ = "0.1.0"
