"""DataFrame operators: labels, vectors, search, PCA, clustering, grouping, metrics."""
