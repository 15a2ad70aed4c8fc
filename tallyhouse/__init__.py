"""Marketplace reports, advertising experiments and outcome models on Apache Spark."""
