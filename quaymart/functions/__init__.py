"""Column expressions: cell cleaning, exact rounding, calendar attributes and derived fields."""
