"""Streaming reports that update incrementally as files arrive.

Each job stores its checkpoint, state and results under `output_dir`. By default it processes all
available files and returns the result; a rerun on the same directories processes only new files.
With a trigger interval in `every`, such as "5 minutes", it keeps running, and its results can be
read concurrently through `stores.LiveTables`.

Late data is never dropped, so there are no watermarks. Results are independent of batch
boundaries, arrival order and restarts.
"""
