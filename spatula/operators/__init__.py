"""DataFrame-in, DataFrame-out operators of a cleansing run."""
