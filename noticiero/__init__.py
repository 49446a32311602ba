"""noticiero: a Spark-native news-corpus analytics engine.

Every job is a function from DataFrames to DataFrames.  Sources read landed
feed polls, section-feed API responses and fetched HTML pages; functions hold
the shared column rules (sentences, tokens, hashed embeddings, chunking, HTML
extraction); operators implement vector search, PCA, density clustering,
near-duplicate grouping and cluster quality scores as Spark joins and
aggregations; plans chain them into the scraping, summary and chunk jobs;
streaming holds the incremental ingest and index-append jobs.
"""

__version__ = "0.1.0"
