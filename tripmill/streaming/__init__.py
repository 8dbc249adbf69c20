"""Structured Streaming jobs that process new files in a folder.

Each job returns its started query and stores its progress in the given `checkpoint` folder.
By default it processes all available data and stops, which suits scheduled runs. If `every` is set
to a trigger interval such as '5 minutes', it keeps running. No job uses a watermark, so
late-arriving rows are never dropped.
"""
