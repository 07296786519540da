"""Individual steps of the refresh pipeline, for tracing a published value back to its inputs.

Each query returns one intermediate result, computed by the same functions that the refresh calls.
"""
