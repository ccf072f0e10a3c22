"""geopix: geotagged photo search and ingest, built on Spark DataFrames.

The package indexes photo records by geohash, stores them laid out by cell,
answers radius and nearest-neighbour searches for one centre or for a whole
table of centres, validates and ingests raw uploads (batch and streaming),
keeps an append-only load history, and exports CSV and GeoJSON.

Every operator is a function from DataFrames to a lazy DataFrame composed of
built-in Spark expressions; callers decide when to collect or write.
"""

__version__ = "0.1.0"
