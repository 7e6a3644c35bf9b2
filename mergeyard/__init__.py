"""mergeyard: keep keyed master tables current from a flow of delimited uploads, on Spark.

An object store receives delimited uploads under ``user/``; a registry of feeds says, by glob
pattern, which master each upload merges into and on which key column; a queue delivers upload
notifications. The library parses the notifications, routes every upload to its feed, reads the
delimited text in the feed's dialect, and upserts the uploads into their masters so that the last
row per key wins, accepting new columns. It reports an outcome and merge statistics for every
delivery, in batch or continuously with Structured Streaming.

Every job is a Spark plan over the store's tables (``feeds``, ``objects``, ``object_records`` and
``notices``); table rows never pass through Spark's driver.
"""

__version__ = "0.1.0"
