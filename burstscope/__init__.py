"""burstscope: find and explain bursts of activity in timestamped social posts.

The package is a set of DataFrame -> DataFrame functions that compose with
``DataFrame.transform``.  ``sources`` decodes raw archives and word lists,
``functions`` holds column expressions, ``operators`` the reusable steps
(tokens, lookups, batches, rankings, entity matching, two-means splits),
``plans`` the end-to-end jobs over a folder of tables and ``streaming`` the
Structured Streaming forms of those jobs.
"""

__version__ = "0.1.0"
