"""Spark pipelines for training and evaluating a complaint classifier from raw product reviews."""

__version__ = "0.1.0"
