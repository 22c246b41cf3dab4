"""Build capacity stacks, merit orders and their history from power plant listings with Apache Spark."""

__version__ = "0.1.0"
