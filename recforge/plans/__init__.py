"""Jobs: end-to-end programs and the named queries built from the operators."""
