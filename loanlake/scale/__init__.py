"""Joins, windows and quantiles that stay parallel under data skew."""
