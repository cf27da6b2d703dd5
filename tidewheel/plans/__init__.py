"""View definitions that declare how results depend on input, for incremental maintenance."""
