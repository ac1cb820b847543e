"""Windows, medians and joins that stay exact and parallel under heavy key skew."""
