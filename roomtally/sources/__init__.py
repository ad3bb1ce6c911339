"""Reading declared inputs and publishing output tables."""
