"""DataFrame transformations for the daily jobs, and the distributed primitives they build on.

Unless documented otherwise, a function that takes ``bars`` expects one row per ticker and date with
null in place of NaN, as stored in the lake or returned by ``bars.deduplicate_loaded_bars``. Series length
is then bounded by the number of dates, so per-ticker windows stay small regardless of table size.
"""
