"""Column functions: payload decoding, timestamps, calendar fields, money
rounding and the review classifier.  All are built from Spark's native
expressions so they stay inside whole-stage code generation."""
