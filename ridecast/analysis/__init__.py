"""Ride and weather analyses. Inputs are fact DataFrames, either read from storage or computed on the fly."""
