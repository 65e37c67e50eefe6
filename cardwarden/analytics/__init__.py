"""Activity reports and approximate aggregations over the stored transactions."""
