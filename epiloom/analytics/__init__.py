"""Time series and geospatial analytics for case and mobility data.

The feeds scale with the number of locations rather than days. Every window in this package is
partitioned by location and applied after aggregating to one row per day, so partition size is
bounded by the date range regardless of duplicate rows.
"""
