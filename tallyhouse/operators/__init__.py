"""Generic DataFrame operators with no transaction or sales logic.

Each is designed for skewed data, where one key may hold a third of all rows, and documents how it handles the skew.
"""
