"""Core reconciliation logic: matching passes, the daily job and the runs built on them."""
