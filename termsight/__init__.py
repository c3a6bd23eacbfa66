"""Early-warning learning analytics on Spark: weekly course activity joined to student outcomes."""

__version__ = "0.1.0"
