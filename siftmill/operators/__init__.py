"""Generic DataFrame operators that handle key skew."""
