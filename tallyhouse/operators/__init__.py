"""Domain-agnostic DataFrame operators: joins, ranking, aggregation, profiling and validation.

They take column names as arguments and assume skewed data, where one key may hold a third of all
rows. Temporary columns start with an underscore and are dropped from the results.
"""
