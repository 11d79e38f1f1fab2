"""Streaming jobs that incrementally update results as Parquet files arrive in a directory.

Each call processes the files added since the last call with the same ``output_dir``, then returns
the current result. Jobs can therefore run on a schedule, resuming from their checkpoint each time.
"""
