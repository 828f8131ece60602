"""Generic DataFrame operators, independent of the trip and weather domain."""
