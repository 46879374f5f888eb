"""pricelake: a PySpark engine for a stock-price lake.

Raw inputs (API responses, landed JSON documents, vendor history CSV lines,
quote snapshots and broker ticks) go through an append-only bronze layer,
typed and checked silver tables, and gold analytics (daily OHLCV bars,
returns, moving averages, volatility, average volume and comparisons).
Everything is a DataFrame transformation or a Structured Streaming job, so
Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
