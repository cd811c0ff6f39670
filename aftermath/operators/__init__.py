"""General DataFrame operators: quantiles, histograms, profiling, ranking, splits."""
