"""Structured Streaming jobs that incrementally update tables as plays, weekly stats and feed pages arrive.

Data can arrive weeks late and must still be processed, so no job sets a watermark. What would otherwise be unbounded
streaming state is persisted in tables, and each batch reads only the subset that it affects.
"""
