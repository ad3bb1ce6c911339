"""Hotel reservation and paid-ad analytics on Spark."""

__version__ = "0.1.0"
