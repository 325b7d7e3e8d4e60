"""Generic DataFrame operators with no taxi-specific logic.

All operators are designed for skewed keys: they either reduce the data before the shuffle or
distribute a hot key's rows across many tasks.
"""
