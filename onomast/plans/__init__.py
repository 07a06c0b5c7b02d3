"""Predefined queries and jobs. Each plan takes a SparkSession and a data directory and returns a DataFrame.

The directory either contains one Parquet table per input or is the root of a warehouse. Plans never modify it.
Plans that write data use a separate warehouse initialized from that directory: at `out` if given, so that a
later call can resume from it, otherwise in scratch storage.
"""
