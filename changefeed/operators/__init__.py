"""DataFrame -> DataFrame operators of the change feed.

Each operator takes its column names as parameters, so it works on any keyed
change feed; the order schemas are only the defaults.
"""
