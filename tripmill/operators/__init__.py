"""Generic DataFrame operators that take column names and are independent of the trip schema.

To tolerate data skew, no operator sends all rows for a key to a single task. They aggregate before
shuffling, and those that need ordering split each key's values into blocks of bounded width.
"""
