"""Structured Streaming jobs that keep results up to date as crawl data arrives.

Each job checkpoints to its output directory and writes every micro-batch at most once, so it can
be restarted after a stop or crash at any point. Crawl files can arrive months late, so the jobs use
no watermarks and never drop late data.
"""
