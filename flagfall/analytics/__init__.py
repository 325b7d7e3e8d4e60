"""Analytics on clean trips beyond the published reports. All take silver rows and write no tables.

Window functions run over aggregates by location, day or hour, which have bounded cardinality, rather
than over individual trips. Where trips must be sorted, large groups are split into range buckets.
"""
