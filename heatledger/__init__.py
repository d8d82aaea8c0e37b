"""Energy, fuel and comfort indicators for a portfolio of residential buildings, on Spark."""

__version__ = "0.1.0"
