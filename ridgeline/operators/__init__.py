"""DataFrame-to-DataFrame operators: relational helpers, text analytics, graphs, sparse matrices and models."""
