"""Load feeds into the warehouse: extract, stage, validate, merge and publish."""
