"""Models for imputing missing data and supporting planning.

Training runs on Spark. Any model collected from the executors has a fixed maximum size.
"""
