"""Models trained on links and anchor text.

Models with a weight per word or domain are stored as tables and applied with a join, so they can be
of any size. Each job saves its model and a ``quality.json`` to its own folder, from which the model
can be loaded to score a later crawl without retraining.
"""
