"""Regression models fitted from sufficient statistics computed with Spark aggregations."""
