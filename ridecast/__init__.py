"""Load taxi trips and weather reports with Spark, and measure the effect of weather on demand."""

__version__ = "0.1.0"
