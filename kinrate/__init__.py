"""Audience similarity and rating prediction for user-business ratings, on Spark."""

__version__ = "0.1.0"
