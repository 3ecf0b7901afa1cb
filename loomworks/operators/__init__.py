"""Generic table operators: surrogate keys, upserts, top-1 picks, constraints, graphs, sampling."""
