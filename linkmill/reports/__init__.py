"""Exact reports on anchors, backlinks, link pages and crawl status.

The reports are designed for skewed data. Counts are aggregated in stages, starting at the finest
grain, so a hot anchor or domain is pre-aggregated before it is shuffled to a single task. Totals
are added with salted joins instead of window functions. DataFrames that are read more than once are
materialized first, so each report parses the crawl only once.
"""
