"""Learned models over the monthly datasets and feeds (Spark MLlib)."""
