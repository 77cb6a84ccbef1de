"""DataFrame operators that take column names as arguments and stay parallel under data skew."""
