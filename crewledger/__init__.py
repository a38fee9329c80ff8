"""Workforce analytics on PySpark.

Loads the extracts of a staffing database (projects, assignments, employees, departments),
validates them, reports on effort, people and skills, and publishes the results.
"""

__version__ = "0.1.0"
