"""Reading, conforming and writing the delivered tables."""
