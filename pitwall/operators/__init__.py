"""Generic DataFrame operators and the table lifecycle of the lakehouse layers."""
