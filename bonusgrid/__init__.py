"""Sign-up bonus pricing for electricity and gas tariffs on Apache Spark."""

__version__ = "0.1.0"
