"""Loading raw records into the star schema."""
