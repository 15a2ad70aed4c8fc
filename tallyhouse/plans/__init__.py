"""End-to-end pipelines for the three studies: read inputs, reuse shared steps and write results.

Each run overwrites earlier results in its output directory, so an interrupted pipeline can safely
be rerun.
"""
