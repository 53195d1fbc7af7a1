"""Dimension and fact builders and the reports over cleaned feeds.

Each builder is a pure function from DataFrames to a DataFrame; the `run_*`
functions open a landing folder, clean what they need and call the builder.
"""
