"""Phrasemill: phrase, TF-IDF and similarity analytics for reviews and social posts, on Spark."""

__version__ = "0.1.0"
