"""Column rules shared by every job: missing tokens, numbers, dates, clock times and measures."""
