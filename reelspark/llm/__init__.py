"""Operators that turn a crawl of documents into training data.

Each module holds one operator over a documents-like DataFrame and the job that runs it over the
stored tables. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
