"""Skew-resistant joins, running aggregates, quantiles and connected components."""
