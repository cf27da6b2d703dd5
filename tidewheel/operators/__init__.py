"""DataFrame operators that Spark lacks, or whose naive form is prone to data skew on hot keys."""
