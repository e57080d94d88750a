"""coinfold: a Spark engine for a one-portfolio cryptocurrency tracker.

It turns a transaction ledger and landed price-API responses into a coin
catalog, ticker mappings, a market snapshot, daily price history, holdings at
any instant or for every day of a spine, priced positions and daily totals.
Every operator is a DataFrame -> DataFrame function; I/O lives in
``coinfold.sources`` and ``coinfold.sinks``; end-to-end jobs taking
``(spark, base_dir)`` live in ``coinfold.jobs``.
"""

__version__ = "0.1.0"
