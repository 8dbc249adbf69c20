"""Readers and writers for trip data: CSV feeds, the Parquet lake and the warehouse."""
