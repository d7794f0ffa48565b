"""flightmart: cleaning, auditing, warehousing and reporting of flight punctuality data on Spark."""
