"""Data lake analytics: data quality, market statistics, signal studies and relationships between tickers.

As in ``operators``, ``bars`` has one row per ticker and date, while ``loaded_bars`` may contain duplicates.
"""
