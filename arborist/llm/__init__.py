"""Operators that clean, compare, score and tokenise large text collections."""
