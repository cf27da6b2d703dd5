"""Order jobs: warehouse loading, validation, stream joins, aggregations and recommendations."""
